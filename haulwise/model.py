"""The freight star schema as one immutable bundle of DataFrames.

A :class:`Model` holds the five tables. Operators read from it and return new
DataFrames; slicers and cleansing return a new Model, so one report's
selection never leaks into another's.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession


@dataclass(frozen=True)
class Model:
    carriers: DataFrame
    routes: DataFrame
    shipments: DataFrame
    costs: DataFrame
    delays: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Model":
        return replace(self, **tables)

    def unique_shipments(self, where: Column | None = None) -> DataFrame:
        """Each shipment_id once, optionally only those matching ``where``.

        Rows sharing a shipment_id are copies, so any survivor is right and a
        row filter may run before the de-duplication, where it reaches the
        Parquet scan. The aggregate collapses copies map-side first.
        """
        s = self.shipments if where is None else self.shipments.where(where)
        return s.dropDuplicates(["shipment_id"])

    def unique_delays(self) -> DataFrame:
        """Each delay_id once (rows sharing a delay_id are copies)."""
        return self.delays.dropDuplicates(["delay_id"])

    def tables(self) -> dict[str, DataFrame]:
        return {
            "carriers": self.carriers, "routes": self.routes,
            "shipments": self.shipments, "costs": self.costs, "delays": self.delays,
        }


def load_model(spark: SparkSession, root: str, fmt: str = "parquet") -> Model:
    """Read the five raw tables under ``root`` with their declared schemas."""
    from haulwise.sources.io import load_table

    return Model(**{
        name: load_table(spark, name, table_path(root, name, fmt), fmt)
        for name in ("carriers", "routes", "shipments", "costs", "delays")
    })


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"

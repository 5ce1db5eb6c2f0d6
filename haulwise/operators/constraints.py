"""Loading under the declared constraints: rows that break one are set aside.

Tables are judged parents first, as a row whose parent was rejected has none.
Equal rows are counted before anything else, so that a key that is repeated very
often is one row with a count when its rows meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.model import Model
from haulwise.operators.quality import broken_rules
from haulwise.sources import schemas
from haulwise.sources.io import checkpoint

# Each table's references: (column, parent table).
REFERENCES = {
    "shipments": [("carrier_id", "carriers"), ("route_id", "routes")],
    "costs": [("shipment_id", "shipments")],
    "delays": [("shipment_id", "shipments")],
}
OUTCOMES = ("broken_rule", "missing_parent", "duplicate_key", "loaded")


def judge(df: DataFrame, name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of table ``name`` with ``copies``, ``outcome`` and ``reason``.

    The outcome is the first that applies: a broken rule, a parent that isn't in
    ``loaded``, a key that another loaded row has, or ``loaded``. Of rows with one
    key, and of cost rows of one shipment, the first in order of key and other columns is
    loaded; all further copies are duplicates (a row of their own).
    """
    cols = [c for c, _, _ in schemas.table_columns(name)]
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).withColumn("broken", broken_rules(name))
    missing = []
    for col, parent in REFERENCES.get(name, []):
        keys = loaded[parent].select(F.col(schemas.key_column(parent)).alias(f"_{col}"))
        rows = rows.join(keys, F.col(col) == F.col(f"_{col}"), "left")
        missing.append(F.when(F.col(f"_{col}").isNull(), F.lit(f"{col}:unknown")))
    rows = rows.withColumn("missing", F.array_compact(F.array(*missing)) if missing else F.array().cast("array<string>"))
    fine = (F.size("broken") == 0) & (F.size("missing") == 0)
    unique = "shipment_id" if name == "costs" else schemas.key_column(name)
    # Rejected rows are spread by all their columns and compete with none.
    place = F.row_number().over(Window.partitionBy(fine, unique, F.when(~fine, F.xxhash64(*cols))).orderBy(*cols))
    rows = rows.withColumn("first", fine & (place == 1))
    kept = F.struct(F.lit("loaded").alias("outcome"), F.lit(None).cast("string").alias("reason"), F.lit(1).cast("bigint").alias("copies"))
    more = F.struct(F.lit("duplicate_key").alias("outcome"), F.lit(f"{unique}:duplicate").alias("reason"), (F.col("copies") - F.col("first").cast("int")).alias("copies"))

    def refused(outcome: str, why: Column) -> Column:
        return F.struct(F.lit(outcome).alias("outcome"), F.array_join(why, ", ").alias("reason"), "copies")

    judged = (F.when(F.size("broken") > 0, F.array(refused("broken_rule", F.col("broken"))))
              .when(F.size("missing") > 0, F.array(refused("missing_parent", F.col("missing"))))
              .when(F.col("first") & (F.col("copies") == 1), F.array(kept)).when(F.col("first"), F.array(kept, more)).otherwise(F.array(more)))
    return rows.select(*cols, F.inline(judged)).select(*cols, "copies", "outcome", "reason")


def judge_model(m: Model) -> dict[str, DataFrame]:
    """The judged rows of all five tables, each stored once."""
    judged: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for name, df in m.tables().items():
        judged[name] = checkpoint(judge(df, name, loaded))
        loaded[name] = judged[name].where("outcome = 'loaded'")
    return judged


def count_outcomes(judged: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows_read and a count for each outcome."""
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("copies"))), F.lit(0)).cast("bigint")
    return reduce(DataFrame.unionByName, [df.agg(count(F.lit(True)).alias("rows_read"), *[count(F.col("outcome") == o).alias(o) for o in OUTCOMES])
                                          .select(F.lit(name).alias("table_name"), "*") for name, df in judged.items()])

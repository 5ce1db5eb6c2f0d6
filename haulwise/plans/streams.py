"""Streaming jobs run over the tables in a folder until they have caught up.

Each run streams the table's files from ``root`` into a fresh folder below
the shared ``spark.checkpoint.dir`` (output and checkpoint side by side) and
returns the final result read back from the sink. Calling the
:mod:`haulwise.streaming.jobs` functions with the same checkpoint instead
resumes an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwise.functions import exprs as X
from haulwise.model import load_model
from haulwise.sources.io import new_run_dir
from haulwise.streaming import jobs as S


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return S.read_stream(spark, name, S.table_glob(root, name))


def stream_ingest_delays(spark: SparkSession, root: str) -> DataFrame:
    """Ingest delay reports once each into a delays table."""
    run = new_run_dir(spark, "stream_ingest_delays")
    S.run_until_caught_up(S.ingest_delays(_stream(spark, root, "delays"),
                                          f"{run}/delays", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/delays")


def stream_delay_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per-cause delay totals maintained as reports arrive."""
    run = new_run_dir(spark, "stream_delay_breakdown")
    S.run_until_caught_up(S.delay_breakdown_totals(_stream(spark, root, "delays"),
                                                   f"{run}/totals", f"{run}/checkpoint"))
    return X.conform(S.read_totals(spark, f"{run}/totals"),
                     "delay_reason string, incidents bigint, delay_days bigint, "
                     "delay_cost decimal(20,2)")


def stream_late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One alert per late delivery as shipment records arrive."""
    run = new_run_dir(spark, "stream_late_deliveries")
    S.run_until_caught_up(S.late_delivery_alerts(_stream(spark, root, "shipments"),
                                                 f"{run}/alerts", f"{run}/checkpoint"))
    return X.conform(spark.read.parquet(f"{run}/alerts"),
                     "shipment_id bigint, carrier_id bigint, expected_delivery date, "
                     "actual_delivery date, days_late int")


def stream_monthly_cost_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost totals maintained as cost rows arrive."""
    run = new_run_dir(spark, "stream_monthly_cost_totals")
    S.run_until_caught_up(S.monthly_cost_totals(_stream(spark, root, "costs"),
                                                lambda session: load_model(session, root).shipments,
                                                f"{run}/totals", f"{run}/checkpoint"))
    return X.conform(S.read_totals(spark, f"{run}/totals"),
                     "month date, cost_rows bigint, total_cost decimal(20,2)")

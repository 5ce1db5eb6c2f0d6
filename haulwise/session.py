"""Spark settings the jobs are designed for, and a session builder for local use.

On a cluster, pass :data:`RECOMMENDED_CONF` to the session or job submission;
the jobs also run on any session, only less tuned.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions (one carrier or route can hold a large share of shipments),
    # and turn sort-merge joins into broadcasts once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Static broadcasts only for sides whose statistics are under 32 MB; the
    # dimension tables (carriers, routes) fall under it, facts never do.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # The jobs run unattended: no web UI (and no port) for the session.
    "spark.ui.enabled": "false",
    # Dates and load times carry no zone; keep every conversion in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming de-duplication remembers every key; RocksDB keeps that state
    # off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "haulwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (which wins)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

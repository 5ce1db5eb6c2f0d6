"""Structured Streaming jobs over the freight feeds.

* :func:`ingest_delays` appends each delay report to the delays table once,
  however often it arrives.
* :func:`delay_breakdown_totals` keeps per-cause delay totals current.
* :func:`late_delivery_alerts` raises one alert per late delivery.
* :func:`monthly_cost_totals` keeps monthly cost totals current, joining cost
  rows to their shipment's dispatch month.

Each job keeps its progress and state in a checkpoint folder, so a stopped
job resumes where it stopped without losing or repeating rows. Duplicates
are removed with keyed streaming state and no watermark: late rows are never
dropped, at the price of remembering every key (use the RocksDB state store
for large key sets). Append outputs use the file sink, whose commit log makes
them exactly-once; running totals are written whole after every micro-batch
as a new committed version (see :mod:`haulwise.sources.layers`), so readers
always see one complete set of totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulwise.functions import exprs as X
from haulwise.sources import layers, schemas


def table_glob(root: str, name: str, fmt: str = "parquet") -> str:
    """A path pattern matching exactly ``root/name.fmt``, whether that is one
    file or a folder of part files. The streaming file source needs a folder
    or a pattern, not a single file; bracketing the last letter turns the path
    into a pattern that still matches only itself."""
    target = f"{root.rstrip('/')}/{name}.{fmt}"
    return f"{target[:-1]}[{target[-1]}]"


def read_stream(spark: SparkSession, name: str, path: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table with its declared schema.

    ``path`` is a folder or a path pattern (see :func:`table_glob`);
    ``file_glob`` picks file names inside a folder.
    """
    reader = spark.readStream.schema(schemas.schema(name)).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(*[c for c, _, _ in schemas.table_columns(name)])


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def ingest_delays(delays: DataFrame, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append each distinct delay_id once to the Parquet table at ``table``."""
    unique = delays.dropDuplicates(["delay_id"])
    writer = (unique.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def _commit_totals(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        layers.write_objects(batch.sparkSession, table, {"totals": batch})
    return write


def delay_breakdown_totals(delays: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Per-cause incidents, days and cost over distinct delays, kept current."""
    totals = delays.dropDuplicates(["delay_id"]).groupBy("delay_reason").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("delay_days").alias("delay_days"),
        F.sum("delay_cost").alias("delay_cost"),
    )
    writer = (totals.writeStream.outputMode("complete").foreachBatch(_commit_totals(table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def late_delivery_alerts(shipments: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """One alert per shipment delivered after its promised day."""
    a, e = F.col("actual_delivery"), F.col("expected_delivery")
    late = shipments.where((F.col("status") == "delivered") & a.isNotNull() & e.isNotNull()
                           & (a > e))
    alerts = late.dropDuplicates(["shipment_id"]).select(
        "shipment_id", "carrier_id", "expected_delivery", "actual_delivery",
        F.datediff(a, e).alias("days_late"))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def _add_costs(table: str, load_shipments: Callable[[SparkSession], DataFrame]):
    """Adds each batch of cost rows to the totals of the batch before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = layers.latest_version(spark, table)
        done = int(last.rsplit("/v", 1)[1].split("-")[0]) if last else -1
        if done > batch_id:
            raise ValueError(f"the totals under {table} belong to another checkpoint")
        if done == batch_id:  # committed just before a restart
            return
        costs = batch.where("shipment_id IS NOT NULL").groupBy("shipment_id").agg(
            F.count(F.lit(1)).alias("cost_rows"), X.sum_money(X.total_cost()).alias("total_cost"))
        if last:  # costs that came before their shipment
            waiting = layers.read_object(spark, last, "costs").where("NOT known")
            costs = costs.unionByName(waiting.select(*costs.columns))
        months = (load_shipments(spark).select("shipment_id", X.month_start("shipment_date").alias("month"))
                  .join(costs.select("shipment_id"), "shipment_id", "left_semi")
                  .dropDuplicates(["shipment_id"]).withColumn("known", F.lit(True)))
        placed = costs.join(months, "shipment_id", "left").withColumn("known", F.col("known").isNotNull())

        path = layers.new_version(table, f"{batch_id:012d}")
        counts = layers.write_all(path, {"costs": placed})
        columns = ["month", "cost_rows", "total_cost"]
        sums = layers.read_object(spark, path, "costs").where("known").select(*columns)
        if last:
            sums = sums.unionByName(layers.read_object(spark, last, "totals").select(*columns))
        totals = sums.groupBy("month").agg(F.sum("cost_rows").alias("cost_rows"),
                                           X.sum_money("total_cost").alias("total_cost"))
        layers.commit(spark, path, counts | layers.write_all(path, {"totals": totals}))
    return write


def monthly_cost_totals(costs: DataFrame, load_shipments: Callable[[SparkSession], DataFrame], table: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Monthly cost rows and totals by dispatch month, however late a cost is booked.

    Each cost_id counts once. ``load_shipments`` reads the shipments anew for every
    batch, so that shipments added while the job runs are found; of them only those
    with new costs are kept. Costs of unknown shipments wait until a later batch
    finds their shipment. ``table`` and ``checkpoint`` belong together: begin or
    resume with both.
    """
    writer = (costs.dropDuplicates(["cost_id"]).writeStream.outputMode("append")
              .foreachBatch(_add_costs(table, load_shipments)).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete set of totals written by a totals job."""
    version = layers.latest_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no totals committed under {table} yet")
    return layers.read_object(spark, version, "totals")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

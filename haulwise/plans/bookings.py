"""Jobs on the booking feed, whose senders each leave out some columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.functions import exprs as X
from haulwise.sources.io import COLUMN_DEFAULTS, complete_records


def complete_bookings(feed: DataFrame) -> DataFrame:
    """Bookings with the schema's defaults for what their senders left out, and total_cost.
    A booking is entered when it is loaded, unless its sender says otherwise."""
    defaults = {c: F.lit(v) for table in ("shipments", "costs") for c, v in COLUMN_DEFAULTS[table].items()}
    done = complete_records(feed, defaults | {"created_at": F.col("loaded_at")}, always=("booking_id", "loaded_at"))
    return done.withColumn("total_cost", X.total_cost())


def apply_load_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The booking feed, completed with the schema's defaults."""
    return complete_bookings(spark.read.parquet(f"{root}/booking_feed.parquet")).drop("columns_sent", "loaded_at")

"""Freight bill audit: costs far above those of comparable shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions import exprs as X
from haulwise.functions.joins import broadcast_within
from haulwise.model import Model
from haulwise.operators.views import cost_per_km
from haulwise.sources.io import checkpoint

PEER_KEYS = ["carrier_type", "origin_country", "dest_country"]
OVERPRICED_DDL = (
    "shipment_id bigint, carrier_id bigint, route_id bigint, carrier_type string, origin_country string, "
    "dest_country string, total_cost decimal(10,2), cost_per_km decimal(18,4), upper_limit decimal(24,7)"
)


def quartiles(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact interpolated quartiles ``q1`` and ``q3`` of ``value``, a decimal with
    four places, in each ``group``.

    Values are counted, first by whole hundredths. Running sums of these
    counts tell which hundredth each needed rank falls into, and only the at
    most 100 values within it are then counted one by one. So a group that holds most of
    the rows is never in one task, only its counts are.
    """
    exact = rows.groupBy(group, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("cell", F.floor(F.col("v") * 100))
    upto = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = exact.groupBy(group, "cell").agg(F.sum("n").alias("n"))
    cells = cells.select(group, "cell", "n", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("begin"),
                         F.sum("n").over(Window.partitionBy(group)).alias("size"))
    # Ranks below and above each quartile; quarters of a rank are their distance.
    at = F.array(*[F.least(F.floor((F.col("size") - 1) * k / 4) + up, F.col("size") - 1) for k in (1, 3) for up in (0, 1)])
    within = lambda begin, n: lambda rank: (rank >= begin) & (rank < begin + n)
    cells = cells.withColumn("ranks", F.filter(at, within(F.col("begin"), F.col("n")))).where(F.size("ranks") > 0)
    inside = Window.partitionBy(group, "cell").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    values = exact.join(cells.select(group, "cell", "begin", "size", "ranks"), [group, "cell"]).withColumn(
        "begin", F.col("begin") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
    found = values.select(group, "size", "v", F.explode(F.array_distinct(F.filter("ranks", within(F.col("begin"), F.col("n"))))).alias("rank"))

    def quartile(k: int):
        low = F.floor((F.col("size") - 1) * k / 4)
        value_at = lambda rank: F.max(F.when(F.col("rank") == F.least(rank, F.col("size") - 1), F.col("v")))
        part = (F.max((F.col("size") - 1) * k % 4) * F.lit(25)).cast("decimal(4,0)")
        return ((value_at(low) * 100 + (value_at(low + 1) - value_at(low)) * part) / 100).cast("decimal(22,6)")

    return found.groupBy(group).agg(quartile(1).alias("q1"), quartile(3).alias("q3"))


def overpriced_shipments(m: Model) -> DataFrame:
    """Cost rows whose cost per km is above q3 + 1.5 * (q3 - q1) of their peers: rows of
    the cost-per-km view with the same transport mode and countries (exact text,
    NULLs equal)."""
    view = cost_per_km(m).where("cost_per_km IS NOT NULL")
    rows = checkpoint(view.select("shipment_id", "carrier_id", "route_id", *PEER_KEYS, "total_cost", "cost_per_km", F.struct(*PEER_KEYS).alias("peers")))
    limits = checkpoint(quartiles(rows, "peers", "cost_per_km").select(
        "peers", (F.col("q3") + (F.col("q3") - F.col("q1")) * F.lit("1.5").cast("decimal(2,1)")).cast("decimal(24,7)").alias("upper_limit")))
    out = rows.join(broadcast_within(limits, limits.count()), "peers").where(F.col("cost_per_km") > F.col("upper_limit"))
    return X.conform(out, OVERPRICED_DDL)

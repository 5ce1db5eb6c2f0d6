"""Approximate statistics for very large tables.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary
whose size is set by ``accuracy``, not by the data), and distinct counts use
HyperLogLog++ via ``approx_count_distinct``. Both aggregate map-side, so a
hot group costs no more memory than a small one. With ``accuracy`` 10,000 the
returned value's rank is within 1/10,000 of the requested rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import exprs as X
from haulwise.model import Model
from haulwise.operators.cleansing import fix_negative_weights
from haulwise.operators.views import cost_per_km

ACCURACY = 10000


def weight_median_by_cargo(m: Model, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median weight per cargo type (signs corrected, NULLs left out)."""
    known = fix_negative_weights(m.unique_shipments()).where(F.col("weight_kg").isNotNull())
    g = known.groupBy("cargo_type").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.percentile_approx("weight_kg", 0.5, accuracy).alias("approx_median"),
    )
    return X.conform(g, "cargo_type string, shipment_count bigint, "
                        "approx_median decimal(10,2)")


def cost_per_km_quantiles_by_carrier(m: Model, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of per-shipment cost per km."""
    rows = cost_per_km(m).where(F.col("cost_per_km").isNotNull())
    g = rows.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("cost_per_km", [0.5, 0.9], accuracy).alias("_q"),
    ).select("carrier_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    return X.conform(g, "carrier_id bigint, rows bigint, p50 decimal(18,4), p90 decimal(18,4)")


def distinct_shipments_by_month(m: Model, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct shipment_ids per dispatch month; copies never add."""
    g = m.shipments.groupBy(X.month_start("shipment_date").alias("month")).agg(
        F.approx_count_distinct("shipment_id", rsd).cast("double").alias("approx_shipments"))
    return X.conform(g, "month date, approx_shipments double")


def delay_days_quantiles_by_reason(m: Model, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay days per cause."""
    g = m.unique_delays().groupBy("delay_reason").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("delay_reason", "incidents",
             *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    return X.conform(g, "delay_reason string, incidents bigint, p50 int, p90 int, p99 int")

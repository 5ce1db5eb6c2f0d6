"""The tables behind the report's visuals: cards, bars, trend lines, breakdowns.

Every report accepts a (possibly sliced) :class:`~haulwise.model.Model`.
Cost reports start from the per-shipment fact (costs summed per shipment, one
row per shipment), so joining a shipment's carrier or route never repeats a
cost row and no cost row is joined twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import exprs as X
from haulwise.model import Model
from haulwise.operators import measures as M
from haulwise.operators.views import on_time_rows, shipment_facts

BREAKDOWN_DDL = (
    "delay_reason string, delay_days bigint, delay_cost decimal(20,2), incidents bigint, "
    "is_total boolean"
)


def cost_overview(m: Model) -> DataFrame:
    """Cost cards: total cost, cost per route kilometre, shipment count."""
    return M.measures(m).select("total_cost", "avg_cost_per_km", "shipment_count")


def delivery_overview(m: Model) -> DataFrame:
    """Delivery cards: on-time rate, delay rate, delivered count.

    Reads shipments only; the rates are those of :func:`measures.measures`.
    """
    g = m.unique_shipments().agg(*M.delivery_counts())
    delivered = F.col("delivered_count")
    out = g.select(
        F.coalesce(X.pct("on_time_count", delivered, 6), F.lit(0)).alias("on_time_rate_pct"),
        F.coalesce(X.pct("_late_count", delivered, 6), F.lit(0)).alias("delay_rate_pct"),
        delivered,
    )
    return X.conform(out, "on_time_rate_pct decimal(20,6), delay_rate_pct decimal(20,6), "
                          "delivered_count bigint")


def costed_shipments(m: Model, carriers: bool = True, routes: bool = True) -> DataFrame:
    """Per-shipment cost of shipments with at least one cost row, restricted
    to shipments whose carrier and route exist (as the trend view joins them)."""
    f = shipment_facts(m).where(F.col("cost_rows") > 0)
    if carriers:
        f = f.join(m.carriers.select("carrier_id", "carrier_name", "carrier_type"), "carrier_id")
    if routes:
        f = f.join(m.routes.select("route_id", "origin_country", "dest_country", "distance_km"),
                   "route_id")
    return f.withColumn("month", X.month_start("shipment_date"))


def cost_by_carrier(m: Model) -> DataFrame:
    """Total cost per carrier name, largest first.

    Carriers sharing an identical name are summed together; names differing
    in spaces or case stay apart.
    """
    g = costed_shipments(m, routes=False).groupBy("carrier_name").agg(
        X.sum_money("cost_total").alias("total_cost"))
    return X.conform(g, "carrier_name string, total_cost decimal(20,2)").orderBy(
        F.col("total_cost").desc_nulls_last(), F.col("carrier_name").asc())


def monthly_cost_trend(m: Model) -> DataFrame:
    """Total cost per dispatch month, never repeated per delay."""
    g = costed_shipments(m).groupBy("month").agg(X.sum_money("cost_total").alias("total_cost"))
    return X.conform(g, "month date, total_cost decimal(20,2)").orderBy("month")


def carrier_monthly_trend(m: Model) -> DataFrame:
    """The cost trend per carrier name, as each carrier bar cross-filters it."""
    g = costed_shipments(m).groupBy("carrier_name", "month").agg(
        X.sum_money("cost_total").alias("total_cost"))
    return X.conform(g, "carrier_name string, month date, total_cost decimal(20,2)")


def on_time_by_carrier(m: Model) -> DataFrame:
    """Each carrier's on-time rate, reported once, most reliable first."""
    g = on_time_rows(m).groupBy("carrier_id", "carrier_name").agg(
        X.pct(F.sum("is_on_time"), F.count(F.lit(1)), 2).alias("carrier_on_time_rate_pct"))
    out = X.conform(g, "carrier_id bigint, carrier_name string, "
                       "carrier_on_time_rate_pct decimal(7,2)")
    return out.orderBy(F.col("carrier_on_time_rate_pct").desc_nulls_last(),
                       "carrier_name", "carrier_id")


def delay_breakdown(m: Model, reasons: Iterable[str] | None = None) -> DataFrame:
    """Delay days, cost and incidents per cause, plus a totals row.

    ``reasons`` restricts the table to the causes picked (matched exactly),
    and the totals row then covers the pick only. The totals row is derived
    from the per-cause rows, so delays are scanned once, and it exists even
    when nothing is selected.
    """
    d = m.unique_delays()
    if reasons is not None:
        d = d.where(F.col("delay_reason").isin(list(reasons)))
    per_reason = d.groupBy("delay_reason").agg(
        F.sum("delay_days").alias("delay_days"),
        X.sum_money("delay_cost").alias("delay_cost"),
        F.count(F.lit(1)).alias("incidents"),
    ).withColumn("is_total", F.lit(False))
    totals = per_reason.agg(
        F.lit(None).cast("string").alias("delay_reason"),
        F.sum("delay_days").alias("delay_days"),
        X.sum_money("delay_cost").alias("delay_cost"),
        F.coalesce(F.sum("incidents"), F.lit(0)).alias("incidents"),
        F.lit(True).alias("is_total"),
    )
    out = X.conform(per_reason, BREAKDOWN_DDL).unionByName(X.conform(totals, BREAKDOWN_DDL))
    return out.orderBy("is_total", F.col("delay_days").desc_nulls_last(), "delay_reason")


def delay_share(m: Model) -> DataFrame:
    """Each cause's percentage of all delay days (NULL when they sum to 0)."""
    per_reason = m.unique_delays().groupBy("delay_reason").agg(
        F.sum("delay_days").alias("delay_days"))
    total = per_reason.agg(F.sum("delay_days")).scalar()
    out = per_reason.withColumn(
        "share_pct",
        F.try_divide(F.col("delay_days").cast("double") * 100.0, total.cast("double")),
    )
    return X.conform(out, "delay_reason string, delay_days bigint, share_pct double")


def key_findings(m: Model) -> DataFrame:
    """Costliest carrier, leading delay cause and peak cost month.

    Each finding is the top row of its report; NULL totals never win, and a
    finding without any candidate is absent.
    """
    carrier = cost_by_carrier(m).where(F.col("total_cost").isNotNull()).orderBy(
        F.col("total_cost").desc(), "carrier_name").limit(1).select(
        F.lit("costliest_carrier").alias("finding"), F.col("carrier_name").alias("label"),
        F.col("total_cost").alias("value"))
    cause = delay_share(m).where(F.col("delay_days").isNotNull()).orderBy(
        F.col("delay_days").desc(), "delay_reason").limit(1).select(
        F.lit("leading_delay_cause").alias("finding"), F.col("delay_reason").alias("label"),
        F.col("delay_days").alias("value"))
    month = monthly_cost_trend(m).where(F.col("total_cost").isNotNull()).orderBy(
        F.col("total_cost").desc(), "month").limit(1).select(
        F.lit("peak_month").alias("finding"),
        F.date_format("month", "yyyy-MM-dd").alias("label"),
        F.col("total_cost").alias("value"))
    ddl = "finding string, label string, value decimal(20,2)"
    return reduce(DataFrame.unionByName, [X.conform(f, ddl) for f in (carrier, cause, month)])

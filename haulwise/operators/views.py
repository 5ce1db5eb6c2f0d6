"""The four analytical views: cost per km, on-time rate, monthly trends, KPI summary.

The wide views are built from a *per-shipment fact*: costs and delays are
first aggregated per shipment_id (hash aggregates that combine map-side, so a
shipment with a huge number of rows never lands whole in one task), then
joined one-to-one to the unique shipments on the same key. Row multiplicities
of the row-level joins (each cost row, each delay) are then reproduced with
arithmetic instead of materialising the joined rows.

Dimension joins (carriers, routes) are left to Spark: they broadcast when the
table statistics are under ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise fall back to a sort-merge join that AQE may still convert at run
time once it has measured the side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions import exprs as X
from haulwise.model import Model

COST_PER_KM_DDL = (
    "shipment_id bigint, shipment_date date, carrier_id bigint, carrier_name string, "
    "carrier_type string, carrier_country string, route_id bigint, origin_city string, "
    "origin_country string, dest_city string, dest_country string, distance_km decimal(8,2), "
    "weight_kg decimal(10,2), cargo_type string, fuel_cost decimal(10,2), "
    "toll_cost decimal(10,2), labour_cost decimal(10,2), other_cost decimal(10,2), "
    "total_cost decimal(10,2), cost_per_km decimal(18,4), cost_per_kg decimal(18,4), "
    "shipment_month date, shipment_quarter date, shipment_year int"
)
ON_TIME_BASE_DDL = (
    "shipment_id bigint, carrier_id bigint, route_id bigint, shipment_date date, "
    "cargo_type string, expected_delivery date, actual_delivery date, status string, "
    "is_on_time int, days_late int, shipment_month date, shipment_quarter date, "
    "shipment_year int, carrier_name string, carrier_type string, carrier_country string, "
    "origin_city string, origin_country string, dest_city string, dest_country string, "
    "distance_km decimal(8,2), route_type string"
)
ON_TIME_DDL = ON_TIME_BASE_DDL + (
    ", carrier_on_time_rate_pct decimal(7,2), route_on_time_rate_pct decimal(7,2), "
    "monthly_on_time_rate_pct decimal(7,2)"
)
MONTHLY_TRENDS_DDL = (
    "month date, year int, month_num int, carrier_id bigint, carrier_name string, "
    "carrier_type string, route_type string, origin_country string, dest_country string, "
    "shipment_count bigint, total_weight_kg decimal(20,2), total_cost decimal(20,2), "
    "avg_cost_per_shipment decimal(14,6), total_fuel_cost decimal(20,2), "
    "total_toll_cost decimal(20,2), total_labour_cost decimal(20,2), "
    "total_other_cost decimal(20,2), avg_cost_per_km decimal(20,4), delivered_count bigint, "
    "on_time_count bigint, late_count bigint, cancelled_count bigint, delay_incidents bigint, "
    "total_delay_days bigint, total_delay_cost decimal(20,2), on_time_rate_pct decimal(7,2), "
    "late_rate_pct decimal(7,2), cancellation_rate_pct decimal(7,2), "
    "prev_month_cost decimal(20,2), mom_cost_change_pct decimal(20,2)"
)
KPI_SUMMARY_DDL = (
    "total_shipments bigint, total_cost_eur decimal(20,2), "
    "avg_cost_per_shipment decimal(14,2), overall_cost_per_km decimal(20,4), "
    "on_time_rate_pct decimal(7,2), delay_rate_pct decimal(7,2), data_from date, "
    "data_to date"
)

ROUTE_ATTRS = ["route_id", "origin_city", "origin_country", "dest_city", "dest_country",
               "distance_km", "route_type"]


def carrier_attrs() -> list:
    """Carrier columns the views carry, country renamed to carrier_country."""
    return ["carrier_id", "carrier_name", "carrier_type",
            F.col("country_code").alias("carrier_country")]


def costs_per_shipment(costs: DataFrame) -> DataFrame:
    """Per shipment_id: number of cost rows and sums of totals and parts.

    ``cost_total`` is the sum of row totals (a row's total is NULL if a part
    is NULL; NULLs are ignored; NULL if none is known) and ``cost_total_rows``
    the number of rows with a known total.
    """
    t = X.total_cost()
    return costs.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("cost_rows"),
        X.sum_money(t).alias("cost_total"),
        F.count(t).alias("cost_total_rows"),
        *[X.sum_money(c).alias(f"sum_{c}") for c in X.COST_PARTS],
    )


def delays_per_shipment(delays: DataFrame) -> DataFrame:
    """Per shipment_id over distinct delays: count, days, and costs.

    Copies of a delay share its shipment, so de-duplicating on
    (shipment_id, delay_id) first is exact and spreads a busy shipment over
    many tasks before the per-shipment sum.
    """
    unique = delays.groupBy("shipment_id", "delay_id").agg(
        F.first("delay_days").alias("delay_days"), F.first("delay_cost").alias("delay_cost")
    )
    return unique.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("n_delays"),
        F.sum("delay_days").alias("delay_days_sum"),
        X.sum_money(F.coalesce(F.col("delay_cost"), F.lit(0))).alias("delay_cost_sum0"),
        X.sum_money("delay_cost").alias("delay_cost_sum"),
    )


def shipment_facts(m: Model, with_delays: bool = False, where: Column | None = None) -> DataFrame:
    """Unique shipments with their per-shipment cost (and delay) aggregates.

    Shipments without cost rows are kept with ``cost_rows`` 0; ``where``
    filters shipment rows before anything else. All inputs are partitioned by
    shipment_id, so the joins add no shuffle of their own.
    """
    f = m.unique_shipments(where).join(costs_per_shipment(m.costs), "shipment_id", "left")
    f = f.withColumn("cost_rows", F.coalesce(F.col("cost_rows"), F.lit(0)))
    if with_delays:
        f = f.join(delays_per_shipment(m.delays), "shipment_id", "left").withColumn(
            "n_delays", F.coalesce(F.col("n_delays"), F.lit(0)))
    return f


def live_status() -> Column:
    """Status neither NULL nor 'cancelled' nor 'lost' (exact text)."""
    return F.col("status").isNotNull() & ~F.col("status").isin("cancelled", "lost")


def _periods(date_col: str = "shipment_date") -> list:
    return [
        X.month_start(date_col).alias("shipment_month"),
        X.quarter_start(date_col).alias("shipment_quarter"),
        F.year(date_col).alias("shipment_year"),
    ]


def cost_per_km(m: Model) -> DataFrame:
    """Cost per km and per kg of every live, costed shipment and cost row.

    Live means status neither NULL nor 'cancelled' nor 'lost'; costed means a
    cost row with total above 0. One row per shipment and cost row.
    """
    live = m.unique_shipments(live_status())
    costs = m.costs.select("shipment_id", *X.COST_PARTS).withColumn("total_cost", X.total_cost())
    rows = (
        live.join(m.carriers.select(*carrier_attrs()), "carrier_id")
        .join(m.routes.select(*ROUTE_ATTRS), "route_id")
        .join(costs.where(F.col("total_cost") > 0), "shipment_id")
    )
    out = rows.select(
        "*",
        X.ratio("total_cost", "distance_km", 4).alias("cost_per_km"),
        X.ratio("total_cost", "weight_kg", 4).alias("cost_per_kg"),
        *_periods(),
    )
    return X.conform(out, COST_PER_KM_DDL)


def on_time_rows(m: Model) -> DataFrame:
    """Each delivered shipment once with lateness, carrier and route attributes.

    Status must be exactly 'delivered'; shipments of unknown carriers or
    routes drop. The month is that of dispatch, not delivery.
    """
    a, e = F.col("actual_delivery"), F.col("expected_delivery")
    delivered = m.unique_shipments(F.col("status") == "delivered")
    rows = (
        delivered.join(m.carriers.select(*carrier_attrs()), "carrier_id")
        .join(m.routes.select(*ROUTE_ATTRS), "route_id")
    )
    out = rows.select(
        "*",
        X.flag(a.isNotNull() & (a <= e)).alias("is_on_time"),
        F.when(a.isNotNull() & (a > e), F.datediff(a, e)).otherwise(F.lit(0)).alias("days_late"),
        *_periods(),
    )
    return X.conform(out, ON_TIME_BASE_DDL)


def _rate(on_time: str, rows: str):
    return X.pct(on_time, rows, 2).cast("decimal(7,2)")


def on_time(m: Model) -> DataFrame:
    """The on-time view: each delivery with its carrier, route and month rates.

    The rates come from counts at (carrier, route, month) grain, one
    aggregate over the deliveries. Rolled up per carrier, route and month they
    have at most one row per carrier, per route and per calendar month, so
    each is broadcast back to the deliveries when that bound is small (checked
    against the dimension tables' row counts) and the deliveries are never
    shuffled for the join. A window per carrier would instead put each
    carrier's deliveries into one task.
    """
    from haulwise.functions.joins import MAX_MONTHS, broadcast_within

    rows = on_time_rows(m)
    keys = ["carrier_id", "route_id", "shipment_month"]
    cells = rows.groupBy(*keys).agg(
        F.sum("is_on_time").alias("_on_time"), F.count(F.lit(1)).alias("_rows"))

    def rate(key: str, name: str, bound: int) -> DataFrame:
        per_key = cells.groupBy(key).agg(_rate(F.sum("_on_time"), F.sum("_rows")).alias(name))
        return broadcast_within(per_key, bound)

    out = (rows
           .join(rate("carrier_id", "carrier_on_time_rate_pct", m.carriers.count()),
                 "carrier_id", "left")
           .join(rate("route_id", "route_on_time_rate_pct", m.routes.count()),
                 "route_id", "left")
           .join(rate("shipment_month", "monthly_on_time_rate_pct", MAX_MONTHS),
                 "shipment_month", "left"))
    return X.conform(out, ON_TIME_DDL)


MONTHLY_KEYS = ["month", "year", "month_num", "carrier_id", "carrier_name", "carrier_type",
                "route_type", "origin_country", "dest_country"]


def monthly_trends(m: Model, dedupe_delays: bool = False) -> DataFrame:
    """Monthly volume, cost, delivery and delay KPIs per carrier and lane.

    Shipments of every status join carrier, route and each cost row, and then
    each delay. By default the delay join repeats a shipment's cost, weight,
    distance and counts once per delay, exactly as the row-level join does;
    ``dedupe_delays=True`` joins one delay summary per shipment instead.
    Either way delay_incidents counts distinct delays, and delay days and
    cost repeat once per cost row, as the row-level join gives them.

    ``prev_month_cost`` is the cost of the preceding row of the same carrier
    and route type, ordered by month, origin and destination country.
    """
    f = shipment_facts(m, with_delays=True).where(F.col("cost_rows") > 0)
    f = (f.join(m.carriers.select(*carrier_attrs()), "carrier_id")
         .join(m.routes.select(*ROUTE_ATTRS), "route_id"))
    rep = F.lit(1) if dedupe_delays else F.greatest(F.col("n_delays"), F.lit(1))
    rows = (F.col("cost_rows") * rep).cast("decimal(20,0)")
    delivered = F.col("status") == "delivered"
    a, e = F.col("actual_delivery"), F.col("expected_delivery")

    def times(col, k):
        return F.col(col) * k

    g = f.select(
        X.month_start("shipment_date").alias("month"),
        F.year("shipment_date").alias("year"),
        F.month("shipment_date").alias("month_num"),
        "carrier_id", "carrier_name", "carrier_type", "route_type",
        "origin_country", "dest_country",
        rows.alias("_rows"),
        times("weight_kg", rows).alias("_weight"),
        times("cost_total", rep).alias("_cost"),
        (F.col("cost_total_rows") * rep).alias("_cost_n"),
        *[times(f"sum_{c}", rep).alias(f"_{c}") for c in X.COST_PARTS],
        times("distance_km", rows).alias("_distance"),
        F.when(delivered, rows).otherwise(0).alias("_delivered"),
        F.when(delivered & (a <= e), rows).otherwise(0).alias("_on_time"),
        F.when(delivered & (a > e), rows).otherwise(0).alias("_late"),
        F.when(F.col("status") == "cancelled", rows).otherwise(0).alias("_cancelled"),
        F.col("n_delays").alias("_incidents"),
        (F.coalesce(F.col("delay_days_sum"), F.lit(0)) * F.col("cost_rows")).alias("_ddays"),
        (F.coalesce(F.col("delay_cost_sum0"), F.lit(0)) * F.col("cost_rows")).alias("_dcost"),
    ).groupBy(*MONTHLY_KEYS).agg(
        F.sum("_rows").alias("shipment_count"),
        X.sum_money("_weight").alias("total_weight_kg"),
        X.sum_money("_cost").alias("total_cost"),
        X.ratio(X.sum_money("_cost"), F.sum("_cost_n"), 6).alias("avg_cost_per_shipment"),
        *[X.sum_money(f"_{c}").alias(f"total_{c}") for c in X.COST_PARTS],
        X.ratio(X.sum_money("_cost"), F.sum("_distance"), 4).alias("avg_cost_per_km"),
        F.sum("_delivered").alias("delivered_count"),
        F.sum("_on_time").alias("on_time_count"),
        F.sum("_late").alias("late_count"),
        F.sum("_cancelled").alias("cancelled_count"),
        F.sum("_incidents").alias("delay_incidents"),
        F.sum("_ddays").alias("total_delay_days"),
        X.sum_money("_dcost").alias("total_delay_cost"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy("carrier_id", "route_type").orderBy(
        "month", "origin_country", "dest_country")
    prev = F.lag("total_cost").over(w)
    out = g.select(
        "*",
        _rate("on_time_count", "delivered_count").alias("on_time_rate_pct"),
        _rate("late_count", "delivered_count").alias("late_rate_pct"),
        _rate("cancelled_count", "shipment_count").alias("cancellation_rate_pct"),
        prev.alias("prev_month_cost"),
    ).withColumn(
        "mom_cost_change_pct",
        X.pct_of(F.col("total_cost") - F.col("prev_month_cost"), "prev_month_cost", 2),
    )
    return X.conform(out, MONTHLY_TRENDS_DDL)


def kpi_summary(m: Model, dedupe_delays: bool = False) -> DataFrame:
    """One-row executive summary of live shipments (not cancelled or lost).

    Live shipments join each cost row and their route, then each delay. By
    default sums and averages repeat once per delay, as the row-level join
    weighs them; ``dedupe_delays=True`` counts each shipment and cost row once.
    """
    f = shipment_facts(m, with_delays=True, where=live_status()).where(F.col("cost_rows") > 0).join(
        m.routes.select("route_id", "distance_km"), "route_id")
    rep = F.lit(1) if dedupe_delays else F.greatest(F.col("n_delays"), F.lit(1))
    rows = (F.col("cost_rows") * rep).cast("decimal(20,0)")
    delivered = F.col("status") == "delivered"
    on_time = delivered & (F.col("actual_delivery") <= F.col("expected_delivery"))
    g = f.select(
        F.col("cost_total") * rep,
        (F.col("cost_total_rows") * rep).alias("_cost_n"),
        (F.col("distance_km") * rows).alias("_distance"),
        F.when(delivered, rows).otherwise(0).alias("_delivered"),
        F.when(on_time, rows).otherwise(0).alias("_on_time"),
        (F.col("n_delays") > 0).alias("_has_delay"),
        "shipment_date",
    ).toDF("_cost", "_cost_n", "_distance", "_delivered", "_on_time", "_has_delay",
           "shipment_date")
    out = g.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        X.sum_money("_cost").alias("total_cost_eur"),
        X.ratio(X.sum_money("_cost"), F.sum("_cost_n").cast("decimal(20,0)"), 2)
        .alias("avg_cost_per_shipment"),
        X.ratio(X.sum_money("_cost"), F.sum("_distance"), 4).alias("overall_cost_per_km"),
        X.pct(F.sum("_on_time"), F.sum("_delivered"), 2).alias("on_time_rate_pct"),
        X.pct(F.count_if("_has_delay"), F.count(F.lit(1)), 2).alias("delay_rate_pct"),
        F.min("shipment_date").alias("data_from"),
        F.max("shipment_date").alias("data_to"),
    )
    return X.conform(out, KPI_SUMMARY_DDL)


# The views under the names reports use for them.
vw_cost_per_km = cost_per_km
vw_on_time_rate = on_time
vw_monthly_trends = monthly_trends
vw_kpi_summary = kpi_summary

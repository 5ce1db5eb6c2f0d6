"""Data-quality audit of the raw freight tables.

Rows are counted as stored: a repeated row counts again, and a comparison
with NULL is not true. The sixteen audit checks are fused into a handful of
scans (one aggregate per table, plus the joins the orphan and missing-cost
checks need) instead of one scan per check, and every check yields a row even
when it finds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions import exprs as X
from haulwise.functions.joins import broadcast_within
from haulwise.model import Model

# Check names of the audit, in report order.
NULL_WEIGHT = "shipments.weight_kg IS NULL"
DELIVERED_NO_DATE = "delivered but no actual_delivery"
MISSING_COST = "shipments without cost record"
BAD_DISTANCE = "routes with distance <= 0"
NEGATIVE_WEIGHT = "negative weight_kg"
OVERWEIGHT = "weight_kg > 40000 kg"
NEGATIVE_COST = "negative cost components"
ACTUAL_BEFORE = "actual_delivery before shipment_date"
EXPECTED_BEFORE = "expected_delivery before shipment_date"
DUPLICATE_COSTS = "duplicate cost rows (same shipment_id)"
NEAR_DUPLICATES = "near-duplicate shipments"
ORPHAN_CARRIER = "orphan carrier_id in shipments"
ORPHAN_ROUTE = "orphan route_id in shipments"
ORPHAN_DELAY = "orphan shipment_id in delays"
INACTIVE_CARRIER = "shipments with inactive carrier"
DELAY_NOT_LATE = "delays for non-late deliveries"

AUDIT_CHECKS = (
    NULL_WEIGHT, DELIVERED_NO_DATE, MISSING_COST, BAD_DISTANCE, NEGATIVE_WEIGHT,
    OVERWEIGHT, NEGATIVE_COST, ACTUAL_BEFORE, EXPECTED_BEFORE, DUPLICATE_COSTS,
    NEAR_DUPLICATES, ORPHAN_CARRIER, ORPHAN_ROUTE, ORPHAN_DELAY, INACTIVE_CARRIER,
    DELAY_NOT_LATE,
)

OVERWEIGHT_LIMIT_KG = 40000
NEAR_DUPLICATE_KEYS = ["carrier_id", "route_id", "shipment_date", "weight_kg"]


def _as_rows(one_row: DataFrame, names: dict[str, str]) -> DataFrame:
    """Turn a one-row frame of counts into (check_name, issue_count) rows."""
    pairs = [F.struct(F.lit(check).alias("check_name"),
                      F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias("issue_count"))
             for check, col in names.items()]
    return one_row.select(F.explode(F.array(*pairs)).alias("c")).select("c.*")


def _negative_part(prefix: str = "") -> Column:
    return reduce(lambda a, b: a | b, [F.col(prefix + c) < 0 for c in X.COST_PARTS])


def _shipment_row_checks(m: Model) -> DataFrame:
    """Checks answered by one pass over shipments and the two small dimensions."""
    carriers = m.carriers.select(
        "carrier_id", F.col("is_active").alias("_active"), F.lit(True).alias("_carrier_found")
    )
    routes = m.routes.select("route_id", F.lit(True).alias("_route_found"))
    s = m.shipments.join(carriers, "carrier_id", "left").join(routes, "route_id", "left")
    return s.agg(
        *_own_columns(),
        F.count_if(F.col("_carrier_found").isNull()).alias("orphan_carrier"),
        F.count_if(F.col("_route_found").isNull()).alias("orphan_route"),
        F.count_if(F.col("_active") == F.lit(False)).alias("inactive_carrier"),
    )


def _own_columns() -> list[Column]:
    w = F.col("weight_kg")
    return [
        F.count_if(w.isNull()).alias("null_weight"),
        F.count_if((F.col("status") == "delivered") & F.col("actual_delivery").isNull())
        .alias("delivered_no_date"),
        F.count_if(w < 0).alias("negative_weight"),
        F.count_if(w > OVERWEIGHT_LIMIT_KG).alias("overweight"),
        F.count_if(F.col("actual_delivery") < F.col("shipment_date")).alias("actual_before"),
        F.count_if(F.col("expected_delivery") < F.col("shipment_date")).alias("expected_before"),
    ]


def _cost_groups(m: Model) -> DataFrame:
    """Cost rows per shipment_id, with how many of them hold a negative part."""
    return m.costs.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("cost_rows"),
        F.count_if(_negative_part()).alias("negative_rows"),
    )


def _cost_checks(m: Model) -> DataFrame:
    return _cost_groups(m).agg(
        F.sum("negative_rows").alias("negative_cost"),
        F.count_if(F.col("cost_rows") > 1).alias("duplicate_costs"),
    )


def _negative_cost_check(m: Model) -> DataFrame:
    return m.costs.agg(F.count_if(_negative_part()).alias("negative_cost"))


def _missing_cost_check(m: Model) -> DataFrame:
    """Rows per shipment_id without costs; both sides are reduced per id first."""
    live = m.shipments.where("status <> 'cancelled'").groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_rows"))
    costed = m.costs.select("shipment_id").distinct()
    return live.join(costed, "shipment_id", "left_anti").agg(F.sum("_rows").alias("missing_cost"))


def _keyed_checks(m: Model) -> DataFrame:
    """Missing costs, orphan delays and not-late delay pairs in one pass.

    Shipments, delays and cost ids are each reduced per shipment_id first
    (combined map-side, so a key repeated across much of a table reaches the
    shuffle as one row per task), then joined one-to-one on that key. Stored
    copies still count: the per-key tables carry row counts.
    """
    not_late = F.col("actual_delivery").isNull() | (
        F.col("actual_delivery") <= F.col("expected_delivery"))
    ships = m.shipments.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") != "cancelled").alias("_live_rows"),
        F.count_if(not_late).alias("_not_late"),
    )
    delays = m.delays.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_delay_rows"))
    costed = m.costs.select("shipment_id").distinct().withColumn("_costed", F.lit(True))
    keyed = ships.join(delays, "shipment_id", "full").join(costed, "shipment_id", "left")
    known = F.col("_rows").isNotNull()
    return keyed.agg(
        F.coalesce(F.sum(F.when(known & F.col("_costed").isNull(), F.col("_live_rows"))),
                   F.lit(0)).alias("missing_cost"),
        F.coalesce(F.sum(F.when(~known, F.col("_delay_rows"))), F.lit(0)).alias("orphan_delay"),
        F.coalesce(F.sum(F.col("_delay_rows") * F.col("_not_late")), F.lit(0))
        .alias("delay_not_late"),
    )


def _route_checks(m: Model) -> DataFrame:
    d = F.col("distance_km")
    return m.routes.agg(F.count_if(d.isNull() | (d <= 0)).alias("bad_distance"))


def near_duplicate_groups(m: Model) -> DataFrame:
    """Groups of stored shipment rows equal in carrier, route, date and weight.

    NULLs group together. Rows are first collapsed per shipment_id inside each
    group, so the distinct-id count needs no separate distinct aggregate.
    """
    per_id = m.shipments.groupBy(*NEAR_DUPLICATE_KEYS, "shipment_id").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        per_id.groupBy(*NEAR_DUPLICATE_KEYS)
        .agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_ids"),
            F.min("shipment_id").alias("first_shipment_id"),
        )
        .where(F.col("row_count") > 1)
    )


def _near_duplicate_checks(m: Model) -> DataFrame:
    groups = m.shipments.groupBy(*NEAR_DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count_if(F.col("n") > 1).alias("near_duplicates"))


def audit(m: Model) -> DataFrame:
    """All sixteen checks as (check_name, issue_count), one row per check."""
    parts = [
        _as_rows(_shipment_row_checks(m), {
            NULL_WEIGHT: "null_weight", DELIVERED_NO_DATE: "delivered_no_date",
            NEGATIVE_WEIGHT: "negative_weight", OVERWEIGHT: "overweight",
            ACTUAL_BEFORE: "actual_before", EXPECTED_BEFORE: "expected_before",
            ORPHAN_CARRIER: "orphan_carrier", ORPHAN_ROUTE: "orphan_route",
            INACTIVE_CARRIER: "inactive_carrier",
        }),
        _as_rows(_route_checks(m), {BAD_DISTANCE: "bad_distance"}),
        _as_rows(_cost_checks(m), {NEGATIVE_COST: "negative_cost",
                                   DUPLICATE_COSTS: "duplicate_costs"}),
        _as_rows(_near_duplicate_checks(m), {NEAR_DUPLICATES: "near_duplicates"}),
        _as_rows(_keyed_checks(m), {MISSING_COST: "missing_cost",
                                    ORPHAN_DELAY: "orphan_delay",
                                    DELAY_NOT_LATE: "delay_not_late"}),
    ]
    return reduce(DataFrame.unionByName, parts)


def _own_column_checks(m: Model) -> DataFrame:
    """Checks that only need columns of the shipments themselves."""
    return m.shipments.agg(*_own_columns())


# What answers each check on its own, and the column it fills.
_CHECK_SOURCE = {
    NULL_WEIGHT: (_own_column_checks, "null_weight"),
    DELIVERED_NO_DATE: (_own_column_checks, "delivered_no_date"),
    MISSING_COST: (_missing_cost_check, "missing_cost"),
    BAD_DISTANCE: (_route_checks, "bad_distance"),
    NEGATIVE_WEIGHT: (_own_column_checks, "negative_weight"),
    OVERWEIGHT: (_own_column_checks, "overweight"),
    NEGATIVE_COST: (_negative_cost_check, "negative_cost"),
    ACTUAL_BEFORE: (_own_column_checks, "actual_before"),
    EXPECTED_BEFORE: (_own_column_checks, "expected_before"),
    DUPLICATE_COSTS: (_cost_checks, "duplicate_costs"),
    NEAR_DUPLICATES: (_near_duplicate_checks, "near_duplicates"),
    ORPHAN_CARRIER: (_shipment_row_checks, "orphan_carrier"),
    ORPHAN_ROUTE: (_shipment_row_checks, "orphan_route"),
    ORPHAN_DELAY: (_keyed_checks, "orphan_delay"),
    INACTIVE_CARRIER: (_shipment_row_checks, "inactive_carrier"),
    DELAY_NOT_LATE: (_keyed_checks, "delay_not_late"),
}


def audit_check(m: Model, check_name: str) -> DataFrame:
    """One audit check as a one-row (check_name, issue_count) frame.

    Only the pass that answers this check runs.
    """
    source, col = _CHECK_SOURCE[check_name]
    return _as_rows(source(m), {check_name: col})


def dq_null_weight(m: Model) -> DataFrame:
    """Shipment rows without a weight."""
    return audit_check(m, NULL_WEIGHT)


def dq_delivered_without_date(m: Model) -> DataFrame:
    """Delivered shipment rows without a delivery date."""
    return audit_check(m, DELIVERED_NO_DATE)


def dq_missing_cost(m: Model) -> DataFrame:
    """Non-cancelled shipment rows without any cost row (lost ones count)."""
    return audit_check(m, MISSING_COST)


def dq_bad_distance(m: Model) -> DataFrame:
    """Routes whose distance is 0, negative or missing."""
    return audit_check(m, BAD_DISTANCE)


def dq_negative_weight(m: Model) -> DataFrame:
    """Negative weights with their smallest and largest value."""
    return negative_weight_stats(m.shipments)


def dq_overweight(m: Model) -> DataFrame:
    """Shipment rows heavier than 40,000 kg."""
    return audit_check(m, OVERWEIGHT)


def dq_negative_cost(m: Model) -> DataFrame:
    """Cost rows with any negative component."""
    return audit_check(m, NEGATIVE_COST)


def dq_actual_before_shipment(m: Model) -> DataFrame:
    """Shipment rows delivered before dispatch."""
    return audit_check(m, ACTUAL_BEFORE)


def dq_expected_before_shipment(m: Model) -> DataFrame:
    """Shipment rows promised before dispatch."""
    return audit_check(m, EXPECTED_BEFORE)


def dq_duplicate_costs(m: Model) -> DataFrame:
    """shipment_ids with more than one cost row."""
    return audit_check(m, DUPLICATE_COSTS)


def dq_near_duplicate_shipments(m: Model) -> DataFrame:
    """Groups of shipment rows equal in carrier, route, date and weight."""
    return audit_check(m, NEAR_DUPLICATES)


def dq_orphan_carrier(m: Model) -> DataFrame:
    """Shipment rows whose carrier does not exist (NULL included)."""
    return audit_check(m, ORPHAN_CARRIER)


def dq_orphan_route(m: Model) -> DataFrame:
    """Shipment rows whose route does not exist (NULL included)."""
    return audit_check(m, ORPHAN_ROUTE)


def dq_orphan_delay(m: Model) -> DataFrame:
    """Delay rows whose shipment does not exist."""
    return audit_check(m, ORPHAN_DELAY)


def dq_inactive_carrier(m: Model) -> DataFrame:
    """Shipment rows of inactive carriers."""
    return audit_check(m, INACTIVE_CARRIER)


def dq_delay_not_late(m: Model) -> DataFrame:
    """Delay and shipment row pairs whose shipment was not late."""
    return audit_check(m, DELAY_NOT_LATE)


def negative_weight_stats(shipments: DataFrame) -> DataFrame:
    """Count of negative weights with their smallest and largest value."""
    neg = shipments.where(F.col("weight_kg") < 0)
    return neg.agg(
        F.lit(NEGATIVE_WEIGHT).alias("check_name"),
        F.count(F.lit(1)).alias("issue_count"),
        F.min("weight_kg").alias("min_val"),
        F.max("weight_kg").alias("max_val"),
    )


def top_duplicate_costs(costs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` shipment_ids with the most cost rows, among those with several."""
    return (
        costs.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.col("row_count").desc(), F.col("shipment_id").asc())
        .limit(n)
    )


def summary(m: Model) -> DataFrame:
    """One-row overview: totals with null, negative and duplicated-cost counts.

    The duplicated-cost figure is the number of shipment_ids with more than one
    cost row, 0 when there are none.
    """
    dup = _cost_groups(m).agg(F.count_if(F.col("cost_rows") > 1).alias("d"))
    delays = m.delays.agg(F.count(F.lit(1)).alias("n"))
    return m.shipments.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("weight_kg").isNull()).alias("null_weight"),
        F.count_if(F.col("weight_kg") < 0).alias("negative_weight"),
        F.count_if(F.col("status") == "delivered").alias("delivered_count"),
    ).select(
        "total_shipments", "null_weight", "negative_weight",
        dup.scalar().cast("bigint").alias("dup_cost_groups"),
        delays.scalar().cast("bigint").alias("total_delays"),
        "delivered_count",
    )


# --- Declared row rules ------------------------------------------------------

# Columns that may be NULL; every other declared column is NOT NULL.
NULLABLE = {
    "carriers": {"contact_email"},
    "shipments": {"volume_m3", "actual_delivery"},
    "delays": {"delay_cost"},
}
ALLOWED = {
    "carriers": {"carrier_type": X.CARRIER_TYPES},
    "routes": {"route_type": X.ROUTE_TYPES},
    "shipments": {"cargo_type": X.CARGO_TYPES, "status": X.STATUSES},
    "delays": {"delay_reason": X.DELAY_REASONS},
}
# (column, lower bound, strict?)
RANGES = {
    "routes": [("distance_km", 0, True)],
    "shipments": [("weight_kg", 0, True)],
    "costs": [(c, 0, False) for c in X.COST_PARTS],
    "delays": [("delay_days", 0, True), ("delay_cost", 0, False)],
}
MAX_LENGTH = {
    "carriers": {"carrier_name": 100, "contact_email": 150, "country_code": 2},
    "routes": {"origin_city": 100, "dest_city": 100, "origin_country": 2, "dest_country": 2},
    "costs": {"currency": 3},
}


def broken_rules(name: str, columns: tuple[str, ...] | None = None) -> Column:
    """The declared rules that a row of table ``name`` breaks, as an array of
    'COLUMN:RULE'; optionally only those of some columns. A NULL value breaks only its
    NOT NULL rule."""
    from haulwise.sources import schemas

    rules = []
    checked = columns or [c for c, _, _ in schemas.table_columns(name)]
    for col in checked:
        if col not in NULLABLE.get(name, set()):
            rules.append(F.when(F.col(col).isNull(), F.lit(f"{col}:not_null")))
    for col, values in ALLOWED.get(name, {}).items():
        rules += [F.when(~F.col(col).isin(*values), F.lit(f"{col}:allowed"))] * (col in checked)
    for col, lo, strict in RANGES.get(name, []):
        bad = F.col(col) <= lo if strict else F.col(col) < lo
        rules += [F.when(bad, F.lit(f"{col}:range"))] * (col in checked)
    for col, n in MAX_LENGTH.get(name, {}).items():
        rules += [F.when(F.char_length(col) > n, F.lit(f"{col}:length"))] * (col in checked)
    return F.array_compact(F.array(*rules))


def validate_rows(df: DataFrame, name: str) -> DataFrame:
    """(table_name, row_id, rule) for every declared rule a row of table
    ``name`` breaks: one scan; each row builds the array of rules it breaks and
    ``explode`` emits one output row per broken rule."""
    return df.select(
        F.lit(name).alias("table_name"),
        F.col(df.columns[0]).cast("bigint").alias("row_id"),
        F.explode(broken_rules(name)).alias("rule"),
    )


def row_rule_violations(m: Model) -> DataFrame:
    """Every (table, row, broken rule) of the declared row rules, all tables."""
    return reduce(DataFrame.unionByName,
                  [validate_rows(df, name) for name, df in m.tables().items()])


# (table, column) pairs whose values must be unique and present.
UNIQUE_KEYS = [
    ("carriers", "carrier_id"), ("routes", "route_id"), ("shipments", "shipment_id"),
    ("costs", "cost_id"), ("delays", "delay_id"), ("costs", "shipment_id"),
]


def duplicate_keys(m: Model) -> DataFrame:
    """Key values stored more than once, and NULL keys, per checked column."""
    tables = m.tables()
    out = []
    for name, col in UNIQUE_KEYS:
        counts = tables[name].groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
        out.append(
            counts.where((F.col("row_count") > 1) | F.col(col).isNull()).select(
                F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                F.col(col).cast("bigint").alias("value"), "row_count",
            )
        )
    return reduce(DataFrame.unionByName, out)


# Keys that a task holds at once while references are checked.
KEYS_PER_TASK = 500_000


def missing_keys(references: list[DataFrame], parent: DataFrame) -> DataFrame:
    """``value``: the non-NULL references (tables of one column) that ``parent``, a column
    of keys, doesn't have. There are as many partitions as the rows need, so that a
    task's memory doesn't grow with the tables, and a key with many rows takes no more."""
    known = [(parent, True), *((r, False) for r in references)]
    keys = reduce(DataFrame.union, [df.select(F.col(df.columns[0]).cast("bigint").alias("value"), F.lit(k).alias("known")) for df, k in known])
    parts = -(-sum(df.count() for df, _ in known) // KEYS_PER_TASK)
    return (keys.where("value IS NOT NULL").repartition(max(1, parts), "value")
            .groupBy("value").agg(F.bool_or("known").alias("known")).where("NOT known").select("value"))


def foreign_key_violations(m: Model) -> DataFrame:
    """Rows whose non-NULL reference matches no parent key, one row per copy.

    The missing keys are found first; they are few, so the tables themselves need
    neither a shuffle nor a sort."""
    refs = [
        (m.carriers.select("carrier_id"), {"shipments": m.shipments}),
        (m.routes.select("route_id"), {"shipments": m.shipments}),
        (m.shipments.select("shipment_id"), {"costs": m.costs, "delays": m.delays}),
    ]
    out = []
    for parent, children in refs:
        col = parent.columns[0]
        missing = missing_keys([child.select(col) for child in children.values()], parent)
        missing = broadcast_within(missing, missing.count())
        for name, child in children.items():
            rows = child.select(
                F.lit(name).alias("table_name"), F.col(child.columns[0]).cast("bigint").alias("id"),
                F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("value"))
            out.append(rows.join(missing, "value", "left_semi").select(*rows.columns))
    return reduce(DataFrame.unionByName, out)

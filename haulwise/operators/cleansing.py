"""Repairs of the raw freight tables, as pure DataFrame transformations.

Each repair returns the whole table and never alters its input. Order matters
and is fixed by :func:`clean_shipments` / :func:`cleanse`: medians see
corrected signs and the original cargo types, a date filled from the promise
can then be moved past dispatch, and a shipment whose lowest cost row is all
zero ends with no cost row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import exprs as X
from haulwise.functions.joins import broadcast_within
from haulwise.model import Model

OVERSIZE_LIMIT_KG = 35000
SHIPMENT_DDL = (
    "shipment_id bigint, carrier_id bigint, route_id bigint, shipment_date date, "
    "weight_kg decimal(10,2), volume_m3 decimal(10,3), cargo_type string, "
    "expected_delivery date, actual_delivery date, status string, created_at timestamp_ntz"
)
COST_DDL = (
    "cost_id bigint, shipment_id bigint, fuel_cost decimal(10,2), toll_cost decimal(10,2), "
    "labour_cost decimal(10,2), other_cost decimal(10,2), currency string, "
    "recorded_at timestamp_ntz"
)
CARRIER_DDL = (
    "carrier_id bigint, carrier_name string, country_code string, carrier_type string, "
    "contact_email string, is_active boolean, created_at timestamp_ntz"
)


def fix_negative_weights(shipments: DataFrame) -> DataFrame:
    """A negative weight becomes its absolute value."""
    w = F.col("weight_kg")
    return shipments.withColumn("weight_kg", F.when(w < 0, F.abs(w)).otherwise(w))


def _cents(weight: str = "weight_kg"):
    return (F.col(weight) * 100).cast("bigint")


def _median_money(cents: str, freq: str):
    """Exact interpolated median of integer cents, rounded half up, as money.

    The middle of two integers is exact in a double (a whole or a half), so
    rounding it gives the half-up result the decimal median has. Spark's
    ``percentile`` keeps a count per distinct value (weighted by ``freq``) and merges partial results, so memory follows the number of
    distinct weights, not rows.
    """
    q = F.percentile(cents, 0.5, F.col(freq))
    return (F.round(q, 0).cast("decimal(14,0)") / 100).cast(X.MONEY)


def weight_histogram(shipments: DataFrame) -> DataFrame:
    """(cargo_type, cents, n): how many shipments carry each weight per cargo
    type; ``cents`` is NULL for shipments without a weight. Expects each
    shipment once. Combined map-side, its size follows distinct weights."""
    return shipments.groupBy("cargo_type", _cents().alias("cents")).agg(
        F.count(F.lit(1)).alias("n"))


def weight_medians(shipments: DataFrame) -> DataFrame:
    """(cargo_type, median_weight, shipment_count) over known weights.

    Expects each shipment once with signs already corrected. NULL cargo_type
    forms its own group; a type with no known weight has no row. Shipments are
    counted by weight first, so that few rows meet at each cargo type.
    """
    known = weight_histogram(shipments).where("cents IS NOT NULL")
    return known.groupBy("cargo_type").agg(
        _median_money("cents", "n").alias("median_weight"), F.sum("n").alias("shipment_count"))


def _group_medians(hist: DataFrame) -> DataFrame:
    return hist.where(F.col("cents").isNotNull() & F.col("cargo_type").isNotNull()).groupBy(
        "cargo_type").agg(_median_money("cents", "n").alias("_group_median"))


def count_cargo_types(shipments: DataFrame) -> int:
    """Number of cargo types, a bound on the rows of the median table; reads one
    column and combines map-side."""
    return shipments.select("cargo_type").distinct().count()


def impute_missing_weights(shipments: DataFrame, cargo_types: int | None = None) -> DataFrame:
    """Sign fix, then cargo-type median, then overall median (each shipment once).

    ``cargo_types`` is the number of cargo types if known, else they are counted.
    The table of medians is broadcast if that number is small enough, so that
    shipments aren't shuffled by a key with a handful of values.

    Both medians come from one weight histogram: the overall median is taken
    over the known weights plus each type's median counted once per shipment
    it fills, which is the distribution after the cargo-type step.
    """
    s = fix_negative_weights(shipments)
    hist = weight_histogram(s)
    group = _group_medians(hist)
    missing = hist.where(F.col("cents").isNull() & F.col("cargo_type").isNotNull()).select(
        "cargo_type", "n")
    filled = group.join(missing, "cargo_type").select(
        (F.col("_group_median") * 100).cast("bigint").alias("cents"), "n")
    known = hist.where(F.col("cents").isNotNull()).select("cents", "n")
    overall = known.unionByName(filled).agg(_median_money("cents", "n")).scalar()
    if cargo_types is None:
        cargo_types = count_cargo_types(shipments)
    return s.join(broadcast_within(group, cargo_types), "cargo_type", "left").withColumn(
        "weight_kg", F.coalesce(F.col("weight_kg"), F.col("_group_median"), overall)
    ).select(*s.columns)


def dedupe_costs(costs: DataFrame) -> DataFrame:
    """Keep, per shipment_id, the cost row with the smallest cost_id.

    ``min`` of a struct led by cost_id picks that row in one aggregate that
    combines map-side, so a shipment with very many cost rows reaches the
    shuffle as one row per task.
    """
    cols = costs.columns
    first = F.min(F.struct(F.col("cost_id"), *[F.col(c) for c in cols if c != "cost_id"]))
    return costs.groupBy("shipment_id").agg(first.alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def drop_zero_costs(costs: DataFrame) -> DataFrame:
    """Delete rows whose four components all equal 0; NULL parts keep a row."""
    all_zero = (
        (F.col("fuel_cost") == 0) & (F.col("toll_cost") == 0)
        & (F.col("labour_cost") == 0) & (F.col("other_cost") == 0)
    )
    return costs.where(~F.coalesce(all_zero, F.lit(False)))


def with_total_cost(costs: DataFrame) -> DataFrame:
    """Add total_cost = fuel + toll + labour + other, always recomputed."""
    base = costs.drop("total_cost") if "total_cost" in costs.columns else costs
    return base.withColumn("total_cost", X.total_cost())


def fill_missing_delivery(shipments: DataFrame) -> DataFrame:
    """Delivered shipments without a delivery date take the expected date."""
    fill = (F.col("status") == "delivered") & F.col("actual_delivery").isNull()
    return shipments.withColumn(
        "actual_delivery",
        F.when(fill, F.col("expected_delivery")).otherwise(F.col("actual_delivery")),
    )


def fix_impossible_delivery(shipments: DataFrame) -> DataFrame:
    """A delivery before dispatch moves to the day after dispatch."""
    bad = F.col("actual_delivery") < F.col("shipment_date")
    return shipments.withColumn(
        "actual_delivery",
        F.when(bad, F.date_add("shipment_date", 1)).otherwise(F.col("actual_delivery")),
    )


def standardise_carriers(carriers: DataFrame) -> DataFrame:
    """Trim spaces from names; trim and lower-case emails (NULL stays NULL)."""
    return carriers.withColumn("carrier_name", F.trim("carrier_name")).withColumn(
        "contact_email", F.lower(F.trim("contact_email"))
    )


def carrier_replacements(carriers: DataFrame) -> DataFrame:
    """(old_carrier_id, carrier_type, new_carrier_id) for each inactive carrier.

    The replacement is the lowest active carrier_id of exactly the same type;
    NULL when there is none or the type is NULL.
    """
    active = carriers.where(F.col("is_active") == F.lit(True)).groupBy("carrier_type").agg(
        F.min("carrier_id").alias("new_carrier_id")
    ).where(F.col("carrier_type").isNotNull())
    inactive = carriers.where(F.col("is_active") == F.lit(False)).select(
        F.col("carrier_id").alias("old_carrier_id"), "carrier_type"
    )
    return inactive.join(active, "carrier_type", "left").select(
        "old_carrier_id", "carrier_type", "new_carrier_id"
    )


def reassign_inactive_carriers(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Move shipments of inactive carriers to their replacement, if one exists.

    The old-to-new map has at most one row per carrier.
    """
    mapping = carrier_replacements(carriers).where(F.col("new_carrier_id").isNotNull()).select(
        F.col("old_carrier_id").alias("carrier_id"), "new_carrier_id"
    )
    return shipments.join(mapping, "carrier_id", "left").withColumn(
        "carrier_id", F.coalesce(F.col("new_carrier_id"), F.col("carrier_id"))
    ).select(*shipments.columns)


def flag_oversized(shipments: DataFrame, limit_kg: int = OVERSIZE_LIMIT_KG) -> DataFrame:
    """Weights strictly above the limit become cargo_type 'oversized'.

    A NULL cargo_type stays NULL, as a comparison with NULL is not true.
    """
    heavy = (F.col("weight_kg") > limit_kg) & F.col("cargo_type").isNotNull()
    return shipments.withColumn(
        "cargo_type", F.when(heavy, F.lit("oversized")).otherwise(F.col("cargo_type"))
    )


def clean_shipments(shipments: DataFrame, carriers: DataFrame, once: bool = False) -> DataFrame:
    """Every shipment once with all shipment repairs, in their fixed order.
    ``once`` tells that ``shipments`` has no copies."""
    s = shipments if once else shipments.dropDuplicates(["shipment_id"])
    s = impute_missing_weights(s, count_cargo_types(shipments))
    s = fix_impossible_delivery(fill_missing_delivery(s))
    s = reassign_inactive_carriers(s, carriers)
    s = flag_oversized(s)
    return X.conform(s, SHIPMENT_DDL)


def clean_costs(costs: DataFrame) -> DataFrame:
    """Lowest cost_id per shipment, then all-zero rows dropped, with totals."""
    return with_total_cost(drop_zero_costs(dedupe_costs(X.conform(costs, COST_DDL))))


def cleanse(m: Model, shipments_once: bool = False) -> Model:
    """The clean model: tidy carriers, repaired shipments and costs, routes as
    they are, and each delay once. Lazy; nothing is computed until used.
    ``shipments_once`` tells that the shipments have no copies."""
    return Model(
        carriers=standardise_carriers(m.carriers),
        routes=m.routes,
        shipments=clean_shipments(m.shipments, m.carriers, shipments_once),
        costs=clean_costs(m.costs).drop("total_cost"),
        delays=m.unique_delays(),
    )


def cleansing_summary(m: Model) -> DataFrame:
    """One row describing what is left after cleansing ``m`` (a clean model)."""
    costs = m.costs.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("dups")
    )
    return m.shipments.agg(
        F.lit("After cleansing").alias("phase"),
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("weight_kg").isNull()).alias("null_weight_remaining"),
        F.count_if(F.col("weight_kg") < 0).alias("negative_weight_remaining"),
    ).select(
        "phase", "total_shipments", "null_weight_remaining", "negative_weight_remaining",
        F.coalesce(costs.select("rows").scalar(), F.lit(0)).cast("bigint").alias("cost_rows"),
        F.coalesce(costs.select("dups").scalar(), F.lit(0)).cast("bigint")
        .alias("duplicate_costs_remaining"),
    )

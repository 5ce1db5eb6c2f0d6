"""Ready-to-run jobs: each takes a SparkSession and the folder holding the five
raw tables and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in :mod:`haulwise.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwise.functions import exprs as X
from haulwise.model import Model, load_model
from haulwise.operators import approx as P
from haulwise.operators import cleansing as C
from haulwise.operators import outliers as O
from haulwise.operators import quality as Q
from haulwise.operators import reports as R
from haulwise.operators import views as V
from haulwise.plans import layers
from haulwise.sources.io import new_run_dir

# Selections the report's slicer jobs evaluate.
SLICED_CARRIER_COUNT = 3  # the carriers with the smallest ids
SLICED_YEARS = (2024, 2025)
SELECTED_DELAY_REASONS = ("weather", "customs")


def _model(spark: SparkSession, root: str) -> Model:
    return load_model(spark, root)


# --- Sources ------------------------------------------------------------------

def costs_with_total(spark: SparkSession, root: str) -> DataFrame:
    """Every cost row with its recomputed total (delay cost excluded)."""
    return C.with_total_cost(_model(spark, root).costs)


def assign_load_ids(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows numbered 1, 2, ... in load order (load time, then id).

    The surrogate key a loader gives rows that arrive without one; numbering
    is range-partitioned, so no task holds the whole table.
    """
    from haulwise.sources.io import assign_ids

    s = _model(spark, root).shipments
    return assign_ids(s, "load_id", ["created_at", "shipment_id"]).select("load_id", *s.columns)


# --- Quality ------------------------------------------------------------------

def row_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a declared not-null, allowed-value, range or length rule."""
    return Q.row_rule_violations(_model(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values stored more than once, or NULL, for the six unique keys."""
    return Q.duplicate_keys(_model(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference points at a missing parent key."""
    return Q.foreign_key_violations(_model(spark, root))


def negative_weight_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, smallest and largest negative weight."""
    return Q.negative_weight_stats(_model(spark, root).shipments)


def top_duplicate_costs(spark: SparkSession, root: str) -> DataFrame:
    """The twenty shipments with the most cost rows, among those with several."""
    return Q.top_duplicate_costs(_model(spark, root).costs, 20)


def near_duplicate_shipment_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of shipment rows equal in carrier, route, date and weight."""
    return X.conform(
        Q.near_duplicate_groups(_model(spark, root)),
        "carrier_id bigint, route_id bigint, shipment_date date, weight_kg decimal(10,2), "
        "row_count bigint, distinct_ids bigint, first_shipment_id bigint",
    )


def audit_raw_quality(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen-check audit over the raw tables."""
    return Q.audit(_model(spark, root))


def audit_clean_quality(spark: SparkSession, root: str) -> DataFrame:
    """The same audit over the cleansed tables.

    The cleansed tables are stored once for the audit's several passes, apart
    from the clean layer that other jobs read.
    """
    clean = layers.stored_clean_model(spark, _model(spark, root), new_run_dir(spark, "audit_clean_quality"))
    return Q.audit(clean)


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row raw quality overview."""
    return Q.summary(_model(spark, root))


# --- Single audit checks -----------------------------------------------------

def dq_null_weight(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows without a weight."""
    return Q.dq_null_weight(_model(spark, root))


def dq_delivered_without_date(spark: SparkSession, root: str) -> DataFrame:
    """Delivered shipment rows without a delivery date."""
    return Q.dq_delivered_without_date(_model(spark, root))


def dq_missing_cost(spark: SparkSession, root: str) -> DataFrame:
    """Non-cancelled shipment rows without any cost row."""
    return Q.dq_missing_cost(_model(spark, root))


def dq_bad_distance(spark: SparkSession, root: str) -> DataFrame:
    """Routes whose distance is 0, negative or missing."""
    return Q.dq_bad_distance(_model(spark, root))


def dq_negative_weight(spark: SparkSession, root: str) -> DataFrame:
    """Negative weights with their smallest and largest value."""
    return Q.dq_negative_weight(_model(spark, root))


def dq_overweight(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows heavier than 40,000 kg."""
    return Q.dq_overweight(_model(spark, root))


def dq_negative_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost rows with any negative component."""
    return Q.dq_negative_cost(_model(spark, root))


def dq_actual_before_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows delivered before dispatch."""
    return Q.dq_actual_before_shipment(_model(spark, root))


def dq_expected_before_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows promised before dispatch."""
    return Q.dq_expected_before_shipment(_model(spark, root))


def dq_duplicate_costs(spark: SparkSession, root: str) -> DataFrame:
    """shipment_ids with more than one cost row."""
    return Q.dq_duplicate_costs(_model(spark, root))


def dq_near_duplicate_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Groups of shipment rows equal in carrier, route, date and weight."""
    return Q.dq_near_duplicate_shipments(_model(spark, root))


def dq_orphan_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows whose carrier does not exist."""
    return Q.dq_orphan_carrier(_model(spark, root))


def dq_orphan_route(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows whose route does not exist."""
    return Q.dq_orphan_route(_model(spark, root))


def dq_orphan_delay(spark: SparkSession, root: str) -> DataFrame:
    """Delay rows whose shipment does not exist."""
    return Q.dq_orphan_delay(_model(spark, root))


def dq_inactive_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows of inactive carriers."""
    return Q.dq_inactive_carrier(_model(spark, root))


def dq_delay_not_late(spark: SparkSession, root: str) -> DataFrame:
    """Delay and shipment row pairs whose shipment was not late."""
    return Q.dq_delay_not_late(_model(spark, root))


# --- Cleansing ----------------------------------------------------------------

def fix_negative_weights(spark: SparkSession, root: str) -> DataFrame:
    """Shipments with negative weights made positive."""
    return C.fix_negative_weights(_model(spark, root).shipments)


def weight_medians_by_cargo(spark: SparkSession, root: str) -> DataFrame:
    """Exact median weight per cargo type, the values that fill missing weights."""
    s = C.fix_negative_weights(_model(spark, root).unique_shipments())
    return X.conform(C.weight_medians(s),
                     "cargo_type string, median_weight decimal(10,2), shipment_count bigint")


def impute_missing_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment's weight after sign fix and median imputation."""
    s = C.impute_missing_weights(_model(spark, root).unique_shipments())
    return X.conform(s, "shipment_id bigint, cargo_type string, weight_kg decimal(10,2)")


def dedupe_costs(spark: SparkSession, root: str) -> DataFrame:
    """One cost row per shipment: the lowest cost_id."""
    return X.conform(C.dedupe_costs(_model(spark, root).costs), C.COST_DDL)


def drop_zero_costs(spark: SparkSession, root: str) -> DataFrame:
    """Cost rows without the all-zero ones."""
    return C.drop_zero_costs(_model(spark, root).costs)


def fill_missing_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivered shipments without a date take the expected date."""
    return C.fill_missing_delivery(_model(spark, root).shipments)


def fix_impossible_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries before dispatch move to the day after dispatch."""
    return C.fix_impossible_delivery(_model(spark, root).shipments)


def standardise_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Carriers with trimmed names and trimmed, lower-case emails."""
    return C.standardise_carriers(_model(spark, root).carriers)


def carrier_replacements(spark: SparkSession, root: str) -> DataFrame:
    """The active carrier that takes over each inactive carrier's shipments."""
    return C.carrier_replacements(_model(spark, root).carriers)


def reassign_inactive_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Shipments moved from inactive carriers to their replacements."""
    m = _model(spark, root)
    return C.reassign_inactive_carriers(m.shipments, m.carriers)


def flag_oversized(spark: SparkSession, root: str) -> DataFrame:
    """Shipments above 35,000 kg reclassified as oversized."""
    return C.flag_oversized(_model(spark, root).shipments)


def clean_shipments(spark: SparkSession, root: str) -> DataFrame:
    """The clean shipments table."""
    m = _model(spark, root)
    return C.clean_shipments(m.shipments, m.carriers)


def clean_costs(spark: SparkSession, root: str) -> DataFrame:
    """The clean costs table."""
    return C.clean_costs(_model(spark, root).costs)


# --- Views --------------------------------------------------------------------

def cost_per_km_view(spark: SparkSession, root: str) -> DataFrame:
    """Cost per km and per kg of every live, costed shipment."""
    return V.cost_per_km(_model(spark, root))


def on_time_view(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of every delivery with carrier, route and month rates."""
    return V.on_time(_model(spark, root))


def monthly_trends_view(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per carrier and lane, delays joined row by row."""
    return V.monthly_trends(_model(spark, root))


def monthly_trends_dedup_view(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per carrier and lane, one delay summary per shipment."""
    return V.monthly_trends(_model(spark, root), dedupe_delays=True)


def kpi_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """One-row executive summary, delays joined row by row."""
    return V.kpi_summary(_model(spark, root))


def kpi_summary_dedup_view(spark: SparkSession, root: str) -> DataFrame:
    """One-row executive summary without repeating costs per delay."""
    return V.kpi_summary(_model(spark, root), dedupe_delays=True)


# --- Analytics ----------------------------------------------------------------


# --- Measures -----------------------------------------------------------------


# --- Reports ------------------------------------------------------------------

def cost_overview(spark: SparkSession, root: str) -> DataFrame:
    """The cost page's cards."""
    return R.cost_overview(_model(spark, root))


def cost_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Total cost per carrier name, largest first."""
    return R.cost_by_carrier(_model(spark, root))


def monthly_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Total cost per dispatch month."""
    return R.monthly_cost_trend(_model(spark, root))


def carrier_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost per carrier name."""
    return R.carrier_monthly_trend(_model(spark, root))


def delivery_overview(spark: SparkSession, root: str) -> DataFrame:
    """The delivery page's cards."""
    return R.delivery_overview(_model(spark, root))


def on_time_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Carriers by on-time rate, most reliable first."""
    return R.on_time_by_carrier(_model(spark, root))


def delay_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Delay days, cost and incidents per cause, with a totals row."""
    return R.delay_breakdown(_model(spark, root))


def delay_breakdown_selected(spark: SparkSession, root: str) -> DataFrame:
    """The delay breakdown for the causes picked in the pie chart."""
    return R.delay_breakdown(_model(spark, root), SELECTED_DELAY_REASONS)


def delay_share(spark: SparkSession, root: str) -> DataFrame:
    """Each cause's share of all delay days."""
    return R.delay_share(_model(spark, root))


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    """Costliest carrier, leading delay cause and peak cost month."""
    return R.key_findings(_model(spark, root))


def overpriced_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments that cost far more per km than others of their mode and lane."""
    return O.overpriced_shipments(_model(spark, root))


# --- Approximate statistics ---------------------------------------------------

def approx_weight_median_by_cargo(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median weight per cargo type."""
    return P.weight_median_by_cargo(_model(spark, root))


def approx_cost_per_km_quantiles_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of cost per km per carrier."""
    return P.cost_per_km_quantiles_by_carrier(_model(spark, root))


def approx_distinct_shipments_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct shipments per dispatch month."""
    return P.distinct_shipments_by_month(_model(spark, root))


def approx_delay_days_quantiles_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay-day quantiles per cause."""
    return P.delay_days_quantiles_by_reason(_model(spark, root))


"""Approximate statistics checked against exact ranks computed by brute force."""

import math
from collections import defaultdict

from haulwise.model import load_model
from haulwise.operators import approx as P
from haulwise.operators import cleansing as C


def within_rank(values, v, q):
    """True when v is a value whose rank r satisfies |r - ceil(q n)| <= 0.01 n."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_weight_median_rank(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.01")
    exact = defaultdict(list)
    for r in C.fix_negative_weights(m.unique_shipments()).where("weight_kg IS NOT NULL").collect():
        exact[r["cargo_type"]].append(r["weight_kg"])
    out = P.weight_median_by_cargo(m).collect()
    assert {r["cargo_type"] for r in out} == set(exact)
    for r in out:
        assert r["shipment_count"] == len(exact[r["cargo_type"]])
        assert within_rank(exact[r["cargo_type"]], r["approx_median"], 0.5)


def test_delay_day_quantile_ranks(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.01")
    exact = defaultdict(list)
    for r in m.unique_delays().collect():
        exact[r["delay_reason"]].append(r["delay_days"])
    for r in P.delay_days_quantiles_by_reason(m).collect():
        vals = exact[r["delay_reason"]]
        assert r["incidents"] == len(vals)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert within_rank(vals, r[col], q)


def test_distinct_shipments_within_five_percent(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.01")
    exact = defaultdict(set)
    for r in m.shipments.select("shipment_id", "shipment_date").collect():
        exact[r["shipment_date"].replace(day=1)].add(r["shipment_id"])
    doubled = m.with_tables(shipments=m.shipments.unionByName(m.shipments))
    for r in P.distinct_shipments_by_month(doubled).collect():
        n = len(exact[r["month"]])
        assert abs(r["approx_shipments"] - n) <= 0.05 * n


def test_cost_per_km_quantile_ranks(spark, data_dir):
    from haulwise.operators.views import cost_per_km

    m = load_model(spark, f"{data_dir}/sf0.01")
    exact = defaultdict(list)
    for r in cost_per_km(m).where("cost_per_km IS NOT NULL").collect():
        exact[r["carrier_id"]].append(r["cost_per_km"])
    for r in P.cost_per_km_quantiles_by_carrier(m).collect():
        vals = exact[r["carrier_id"]]
        assert r["rows"] == len(vals) and r["p50"] <= r["p90"]
        assert within_rank(vals, r["p50"], 0.5) and within_rank(vals, r["p90"], 0.9)

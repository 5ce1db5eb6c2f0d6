"""Weight imputation against a brute-force median on generated shipments."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from haulwise.operators import cleansing as C
from helpers import shipment, table

CARGO = ["general", "hazardous", "fragile", None]


def median(values):
    v = sorted(values)
    n = len(v)
    mid = v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2
    return Decimal(mid).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_force(rows):
    """Sign fix, per-type median, then the median of all weights after that."""
    weights = {i: (abs(w) if w is not None else None, c) for i, w, c in rows}
    by_type = {}
    for w, c in weights.values():
        if w is not None and c is not None:
            by_type.setdefault(c, []).append(w)
    medians = {c: median(v) for c, v in by_type.items()}
    filled = {i: (w if w is not None else medians.get(c), c) for i, (w, c) in weights.items()}
    known = [w for w, _ in filled.values() if w is not None]
    overall = median(known) if known else None
    return {i: (w if w is not None else overall) for i, (w, _) in filled.items()}


weights = st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=2,
                                           allow_nan=False, allow_infinity=False))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(weights, st.sampled_from(CARGO)), min_size=1, max_size=25))
def test_imputation_matches_brute_force(spark, rows):
    numbered = [(i + 1, w, c) for i, (w, c) in enumerate(rows)]
    df = table(spark, "shipments", [shipment(i, weight=w, cargo_type=c) for i, w, c in numbered])
    got = {r["shipment_id"]: r["weight_kg"] for r in C.impute_missing_weights(df).collect()}
    want = brute_force(numbered)
    assert got == want

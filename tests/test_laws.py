"""Relations that hold between jobs, checked on the sf0.01 tables."""

from collections import defaultdict

import pytest

from haulwise.plans import queries as Q
from haulwise.plans import streams as S


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def by(rows, key, value):
    out = defaultdict(int)
    for r in rows:
        if r[value] is not None:
            out[r[key]] += r[value]
    return dict(out)


def test_carrier_trends_add_up_to_the_monthly_trend(spark, root):
    trend = {r["month"]: r["total_cost"] for r in Q.monthly_cost_trend(spark, root).collect()}
    per_carrier = by(Q.carrier_monthly_trend(spark, root).collect(), "month", "total_cost")
    dedup = by(Q.monthly_trends_dedup_view(spark, root).collect(), "month", "total_cost")
    assert per_carrier == trend == dedup


def test_delay_shares_add_up_to_100(spark, root):
    shares = [r["share_pct"] for r in Q.delay_share(spark, root).collect()]
    assert sum(shares) == pytest.approx(100.0)


def test_streamed_breakdown_equals_the_breakdown_without_totals(spark, root):
    batch = {r["delay_reason"]: (r["incidents"], r["delay_days"], r["delay_cost"])
             for r in Q.delay_breakdown(spark, root).collect() if not r["is_total"]}
    streamed = {r["delay_reason"]: (r["incidents"], r["delay_days"], r["delay_cost"])
                for r in S.stream_delay_breakdown(spark, root).collect()}
    assert streamed == batch

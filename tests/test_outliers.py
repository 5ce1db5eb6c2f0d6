"""The freight bill audit and the forecast's backtest against plain calculations. All rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulwise.model import load_model
from haulwise.operators import outliers, views


def quantile(values, k):
    """The k-th quartile of sorted values, interpolated."""
    low, part = divmod((len(values) - 1) * k, 4)
    return values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * part / 4


def test_quartiles_also_of_a_group_with_most_rows(spark):
    rng = random.Random(1)
    groups = {"hot": 5000, "one": 1, "two": 2, "five": 5, None: 30, "equal": 9}
    rows = [(g, Decimal(7 if g == "equal" else rng.randint(1, 30_000)) / 10_000) for g, n in groups.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)").select(F.struct("g").alias("group"), "v")
    got = {r.group.g: (r.q1, r.q3) for r in outliers.quartiles(df, "group", "v").collect()}
    assert got == {g: tuple(quantile(sorted(v for h, v in rows if h == g), k) for k in (1, 3)) for g in groups}


def test_overpriced_shipments_of_real_tables(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.001")
    rows = views.cost_per_km(m).where("cost_per_km IS NOT NULL").collect()
    peers = {}
    for r in rows:
        peers.setdefault(tuple(r[c] for c in outliers.PEER_KEYS), []).append(r.cost_per_km)
    limit = {}
    for key, values in peers.items():
        q1, q3 = (quantile(sorted(values), k) for k in (1, 3))
        limit[key] = q3 + (q3 - q1) * 3 / 2
    expected = sorted((r.shipment_id, r.total_cost, limit[key]) for r in rows if r.cost_per_km > limit[key := tuple(r[c] for c in outliers.PEER_KEYS)])
    assert sorted((r.shipment_id, r.total_cost, r.upper_limit) for r in outliers.overpriced_shipments(m).collect()) == expected != []


@pytest.fixture()
def series():
    month = lambda k: dt.date(2022 + k // 12, k % 12 + 1, 1)
    rows = [(1, month(k), Decimal(100 + 10 * (k % 12))) for k in range(36)] + [(2, month(k), Decimal(50)) for k in range(36)]
    return rows + [(3, month(2), Decimal(9)), (4, month(33), Decimal(5))]

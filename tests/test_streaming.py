"""Streaming jobs resume from their checkpoint without loss or repeats.

The feed is split into files that arrive between runs; the second file
repeats rows of the first, as a resent report would.
"""

from oracle import rows_of

from haulwise.model import load_model
from haulwise.streaming import jobs as S


def split_feed(spark, df, folder, name, key):
    """Write ``df`` as two files: the first half, then the second half plus
    copies of a few first-half rows."""
    ordered = df.orderBy(key)
    n = df.count()
    first = ordered.limit(n // 2)
    second = ordered.subtract(first).unionByName(first.limit(5))
    first.coalesce(1).write.parquet(f"{folder}/part1")
    return first, second


def test_ingest_delays_exactly_once_across_restarts(spark, data_dir, tmp_path):
    delays = load_model(spark, f"{data_dir}/sf0.001").delays
    src = tmp_path / "feed"
    first, second = split_feed(spark, delays, str(src), "delays", "delay_id")
    table, ck = str(tmp_path / "delays"), str(tmp_path / "ck")
    S.run_until_caught_up(S.ingest_delays(S.read_stream(spark, "delays", str(src / "*")), table, ck))
    # The second file arrives after the stop; the job resumes from its checkpoint.
    second.coalesce(1).write.parquet(str(src / "part2"))
    S.run_until_caught_up(S.ingest_delays(S.read_stream(spark, "delays", str(src / "*")), table, ck))
    S.run_until_caught_up(S.ingest_delays(S.read_stream(spark, "delays", str(src / "*")), table, ck))
    got = spark.read.parquet(table)
    assert got.count() == delays.select("delay_id").distinct().count()
    assert got.select("delay_id").distinct().count() == got.count()


def test_breakdown_resumes_without_double_counting(spark, data_dir, tmp_path):
    delays = load_model(spark, f"{data_dir}/sf0.001").delays
    d1 = delays.where("delay_id % 2 = 0")
    d2 = delays.where("delay_id % 2 = 1").unionByName(d1.limit(3))
    src = tmp_path / "feed"
    d1.coalesce(1).write.parquet(str(src / "a"))
    table, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    stream = S.read_stream(spark, "delays", str(src / "*"))
    S.run_until_caught_up(S.delay_breakdown_totals(stream, table, ck))
    d2.coalesce(1).write.parquet(str(src / "b"))
    S.run_until_caught_up(S.delay_breakdown_totals(
        S.read_stream(spark, "delays", str(src / "*")), table, ck))
    want = delays.dropDuplicates(["delay_id"]).groupBy("delay_reason").agg(
        {"*": "count", "delay_days": "sum", "delay_cost": "sum"}).select(
        "delay_reason", "count(1)", "sum(delay_days)", "sum(delay_cost)")
    got = S.read_totals(spark, table).select("delay_reason", "incidents", "delay_days", "delay_cost")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_late_alerts_once_per_shipment(spark, data_dir, tmp_path):
    m = load_model(spark, f"{data_dir}/sf0.001")
    twice = m.shipments.unionByName(m.shipments)
    src = tmp_path / "feed"
    twice.coalesce(1).write.parquet(str(src / "a"))
    table, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")
    S.run_until_caught_up(S.late_delivery_alerts(
        S.read_stream(spark, "shipments", str(src / "*")), table, ck))
    got = spark.read.parquet(table)
    assert got.count() == got.select("shipment_id").distinct().count() > 0
    assert got.where("days_late <= 0").count() == 0


def test_monthly_cost_totals_count_late_rows_once(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from haulwise.functions import exprs as X

    m = load_model(spark, f"{data_dir}/sf0.001")
    # Rows booked long after dispatch arrive in the second file, with a resent copy.
    late = F.col("cost_id") % 5 == 0
    early, late_rows = m.costs.where(~late), m.costs.where(late)
    src = tmp_path / "feed"
    early.coalesce(1).write.parquet(str(src / "a"))
    table, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    S.run_until_caught_up(S.monthly_cost_totals(
        S.read_stream(spark, "costs", str(src / "*")), lambda _: m.shipments, table, ck))
    late_rows.unionByName(late_rows.limit(3)).coalesce(1).write.parquet(str(src / "b"))
    S.run_until_caught_up(S.monthly_cost_totals(
        S.read_stream(spark, "costs", str(src / "*")), lambda _: m.shipments, table, ck))
    months = m.unique_shipments().select("shipment_id", X.month_start("shipment_date").alias("month"))
    want = m.costs.join(months, "shipment_id").groupBy("month").agg(
        F.count(F.lit(1)), F.sum(X.total_cost()))
    got = S.read_totals(spark, table).select("month", "cost_rows", "total_cost")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_monthly_cost_totals_find_shipments_added_while_running(spark, data_dir, tmp_path):
    m = load_model(spark, f"{data_dir}/sf0.001")
    ids = [r[0] for r in m.costs.join(m.shipments, "shipment_id").select("shipment_id").distinct()
           .orderBy("shipment_id").limit(3).collect()]
    costs, shipments = m.costs.dropDuplicates(["cost_id"]), str(tmp_path / "shipments")
    feed = str(tmp_path / "feed")

    def add(df, folder, k):
        df.where(f"shipment_id = {ids[k]}").coalesce(1).write.mode("append").parquet(folder)

    def counted():
        query.processAllAvailable()
        return sum(r["cost_rows"] for r in S.read_totals(spark, table).collect())

    n = [costs.where(f"shipment_id = {i}").count() for i in ids]
    add(m.shipments, shipments, 0)
    add(costs, f"{feed}/a", 0)
    table = str(tmp_path / "totals")
    query = S.monthly_cost_totals(S.read_stream(spark, "costs", f"{feed}/*"), lambda s: s.read.parquet(shipments),
                                  table, str(tmp_path / "ck"), available_now=False)
    try:
        assert counted() == n[0]
        add(m.shipments, shipments, 1)
        add(costs, f"{feed}/b", 1)
        assert counted() == n[0] + n[1]
        # A cost that comes before its shipment counts as soon as that is known.
        add(costs, f"{feed}/c", 2)
        assert counted() == n[0] + n[1]
        add(m.shipments, shipments, 2)
        add(costs, f"{feed}/d", 0)
        costs.where(f"shipment_id = {ids[0]}").limit(1).selectExpr(
            "cost_id + 1000000000 AS cost_id", *[c for c in costs.columns if c != "cost_id"]
        ).coalesce(1).write.parquet(f"{feed}/e")
        assert counted() == sum(n) + 1
    finally:
        query.stop()

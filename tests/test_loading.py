"""Loading with defaults, under constraints, in parts and as versions. All rows are made up."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulwise.model import load_model
from haulwise.operators import constraints, quality
from haulwise.plans import layers
from haulwise.sources import io
from helpers import carrier, cost, delay, model, route, shipment


# --- Defaults

def test_defaults_follow_the_names_that_a_record_sent(spark):
    rows = [(1, ["STATUS", "Note"], None, 5, "x"), (2, None, "old", 5, "x"), (3, [], "old", 5, "x"), (4, ["size", None, "size", "other"], "old", 5, "x"),
            (5, ["status ", "size"], "old", None, "x")]
    df = spark.createDataFrame(rows, "id int, sent array<string>, status string, size int, note string")
    done = io.complete_records(df, {"status": F.lit("new"), "size": F.lit(0)}, "sent", always=("id",)).drop("sent")
    assert [tuple(r) for r in done.orderBy("id").collect()] == [
        (1, None, 0, "x"), (2, "new", 0, None), (3, "new", 0, None), (4, "new", 5, None), (5, "new", None, None)]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_columns_that_a_source_lacks_take_defaults_on_load(spark, tmp_path, fmt):
    sent = spark.createDataFrame([(1, 7, Decimal("2.50"))], "cost_id bigint, shipment_id bigint, toll_cost decimal(10,2)")
    sent.write.option("header", True).format(fmt).save(str(tmp_path / "c"))
    now = dt.datetime(2025, 1, 2)
    row = io.load_table(spark, "costs", str(tmp_path / "c"), fmt, defaults_as_of=now).select("cost_id", "other_cost", "currency", "recorded_at", "fuel_cost").first()
    assert tuple(row) == (1, Decimal("0.00"), "EUR", now, None)
    assert io.load_table(spark, "costs", str(tmp_path / "c"), fmt).first().currency is None


# --- Constraints

def small_model(spark):
    carriers = [carrier(1), carrier(2, carrier_type="Road"), carrier(3), carrier(3)]
    routes = [route(1), route(2, 0.0)]
    ships = [shipment(1)] * 3 + [shipment(2, carrier_id=2), shipment(3, route_id=9), shipment(4, weight=-1.0), shipment(5), shipment(6, carrier_id=None)]
    costs = [cost(1, 1, fuel=-1.0), cost(3, 1), cost(2, 1), cost(4, 2), cost(5, 77), cost(6, 4), cost(7, 5)]
    return model(spark, carriers, routes, ships, costs, [delay(1, 1), delay(1, 1), delay(2, 3), delay(3, 5, days=0)])


def test_outcomes_of_real_tables_by_sets(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.001")
    broken = {(r.table_name, r.row_id) for r in quality.row_rule_violations(m).collect()}
    loaded = {}
    got = {r.table_name: r.asDict() for r in constraints.count_outcomes(constraints.judge_model(m)).collect()}
    for name, df in m.tables().items():
        outcome, taken = Counter(), set()
        for r in sorted(df.collect(), key=lambda r: r[0]):
            parents = [(c, p) for c, p in constraints.REFERENCES.get(name, [])]
            key = r.shipment_id if name == "costs" else r[0]
            if (name, r[0]) in broken:
                outcome["broken_rule"] += 1
            elif any(r[c] not in loaded[p] for c, p in parents):
                outcome["missing_parent"] += 1
            elif key in taken:
                outcome["duplicate_key"] += 1
            else:
                taken.add(key)
                outcome["loaded"] += 1
        loaded[name] = taken
        assert got[name] == {"table_name": name, "rows_read": df.count(), **{o: outcome[o] for o in constraints.OUTCOMES}}


# --- Loads in parts

def facts(ships, costs, delays, spark):
    m = model(spark, [], [], ships, costs, delays)
    return {"shipments": m.shipments, "costs": m.costs, "delays": m.delays}


# --- Versions and layout


def test_versions_read_the_raw_shipments_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    loaded = [dt.datetime(2020 + k, 6, 1) for k in range(3)]
    # Shipment 1 was loaded again a year later.
    ships = [shipment(0, created_at=loaded[0]), shipment(1, created_at=loaded[1]), shipment(1, created_at=loaded[0]), shipment(2, created_at=loaded[2])]
    raw = model(spark, [carrier(1)], [route(1)], ships, [cost(1, 1)])
    raw = raw.with_tables(shipments=raw.shipments.mapInArrow(note, raw.shipments.schema))
    dates = [dt.date(2021 + k, 1, 1) for k in range(3)]
    series = layers.keep_versions(spark, raw, dates, 3, str(tmp_path / "versions"))
    assert [r.row_count for r in series.contents().where("object_name = 'shipments'").sort("version_date").collect()] == [2, 2, 3]
    assert read.value == len(ships)
    assert {str(p) for p in (tmp_path / "versions").iterdir()} == set(series.written.values())


def test_dashboard_has_every_figure_and_doesnt_change_when_published_again(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    figures = lambda source: Counter(tuple(r) for r in layers.publish_dashboard(spark, source).collect())
    got = figures(root)
    clean = layers.write_clean(spark, load_model(spark, root))
    assert figures(clean) == got
    m = load_model(spark, clean)
    for visual, label in layers.VISUALS.items():
        for r in visual(m).collect():
            for measure, value in r.asDict().items():
                if measure not in ("carrier_id", "is_total", "month", "carrier_name", "delay_reason"):
                    at = None if label is None or r[label] is None else str(r[label])
                    got[visual.__name__, at, measure, None if value is None else float(value)] -= 1
    assert not any(got.values())

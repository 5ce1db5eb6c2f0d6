import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from haulwise.operators import cleansing as C
from helpers import carrier, cost, shipment, table
from oracle import rows_of


def weights_by_id(df):
    return {r["shipment_id"]: r["weight_kg"] for r in df.select("shipment_id", "weight_kg").collect()}


def test_group_median_sees_corrected_signs(spark):
    s = table(spark, "shipments", [
        shipment(1, weight=-30.0), shipment(2, weight=10.0), shipment(3, weight=20.0),
        shipment(4, weight=None)])
    out = weights_by_id(C.impute_missing_weights(s))
    assert out[4] == Decimal("20.00")
    assert out[1] == Decimal("30.00")


def test_global_median_includes_filled_values(spark):
    rows = [shipment(1, weight=-30.0), shipment(2, weight=10.0), shipment(3, weight=20.0),
            shipment(4, weight=None)]
    rows += [shipment(10 + i, weight=w, cargo_type="hazardous")
             for i, w in enumerate([100.0, 200.0, 300.0])]
    rows.append(shipment(20, weight=None, cargo_type="fragile"))
    out = weights_by_id(C.impute_missing_weights(table(spark, "shipments", rows)))
    # general: 30, 10, 20 -> median 20 fills id 4; all eight weights then
    # 10, 20, 20, 30, 100, 200, 300 -> median 30 fills the fragile one.
    assert out[20] == Decimal("30.00")


def test_median_of_two_cents_rounds_half_up(spark):
    s = table(spark, "shipments", [shipment(1, weight=1.13), shipment(2, weight=1.14),
                                   shipment(3, weight=None)])
    assert weights_by_id(C.impute_missing_weights(s))[3] == Decimal("1.14")


def test_no_known_weight_stays_null(spark):
    s = table(spark, "shipments", [shipment(1, weight=None), shipment(2, weight=None)])
    assert set(weights_by_id(C.impute_missing_weights(s)).values()) == {None}


def test_lowest_cost_row_all_zero_leaves_no_cost(spark):
    c = table(spark, "costs", [cost(1, 7, fuel=0.0), cost(2, 7, fuel=50.0)])
    assert C.clean_costs(c).count() == 0


def test_null_part_keeps_zero_row(spark):
    c = table(spark, "costs", [cost(1, 7, fuel=0.0, toll=0.0, labour=0.0, other=None)])
    assert C.drop_zero_costs(c).count() == 1


def test_missing_delivery_filled_then_moved_past_dispatch(spark):
    s = table(spark, "shipments", [shipment(
        1, date=dt.date(2024, 3, 10), expected=dt.date(2024, 3, 8), actual=None,
        status="delivered")])
    s = s.withColumn("actual_delivery", F.lit(None).cast("date"))
    out = C.fix_impossible_delivery(C.fill_missing_delivery(s)).first()
    assert out["actual_delivery"] == dt.date(2024, 3, 11)


def test_standardise_keeps_case_and_null_email(spark):
    c = table(spark, "carriers", [carrier(1, carrier_name="  Fast Co ", contact_email=None),
                                  carrier(2, contact_email=" OPS@X.COM ")])
    rows = {r["carrier_id"]: r for r in C.standardise_carriers(c).collect()}
    assert rows[1]["carrier_name"] == "Fast Co"
    assert rows[1]["contact_email"] is None
    assert rows[2]["contact_email"] == "ops@x.com"


def test_inactive_carrier_moves_to_lowest_active_of_same_type(spark):
    carriers = table(spark, "carriers", [
        carrier(1), carrier(2), carrier(3, is_active=False),
        carrier(4, carrier_type="sea", is_active=False)])
    ships = [shipment(10 + i, carrier_id=2) for i in range(3)]
    ships += [shipment(20, carrier_id=3), shipment(30, carrier_id=4), shipment(40, carrier_id=None)]
    out = {r["shipment_id"]: r["carrier_id"] for r in
           C.reassign_inactive_carriers(table(spark, "shipments", ships), carriers).collect()}
    assert out[20] == 1
    assert out[30] == 4
    assert out[40] is None


def test_oversized_limit_is_strict_and_skips_null_type(spark):
    s = table(spark, "shipments", [
        shipment(1, weight=35000.00), shipment(2, weight=35000.01), shipment(3, weight=40000.00),
        shipment(4, weight=40000.01), shipment(5, weight=50000.0, cargo_type=None)])
    out = {r["shipment_id"]: r["cargo_type"] for r in C.flag_oversized(s).collect()}
    assert out == {1: "general", 2: "oversized", 3: "oversized", 4: "oversized", 5: None}


def test_dedupe_keeps_lowest_cost_id(spark):
    c = table(spark, "costs", [cost(5, 1, fuel=1.0), cost(3, 1, fuel=2.0), cost(9, 2)])
    assert sorted(r["cost_id"] for r in C.dedupe_costs(c).collect()) == [3, 9]


def test_cleansing_is_idempotent_and_keeps_every_shipment(spark, data_dir):
    from haulwise.model import load_model

    raw = load_model(spark, f"{data_dir}/sf0.001")
    once = C.cleanse(raw)
    twice = C.cleanse(once)
    for name in ("carriers", "shipments", "costs", "delays"):
        a, b = getattr(once, name), getattr(twice, name)
        assert rows_of(a.collect()) == rows_of(b.collect()), name
    assert once.shipments.count() == raw.shipments.select("shipment_id").distinct().count()


def test_audit_after_cleansing_meets_its_laws(spark, data_dir):
    from haulwise.model import load_model
    from haulwise.operators import quality as Q

    raw = load_model(spark, f"{data_dir}/sf0.01")
    before = {r[0]: r[1] for r in Q.audit(raw).collect()}
    after = {r[0]: r[1] for r in Q.audit(C.cleanse(raw)).collect()}
    assert set(after) == set(Q.AUDIT_CHECKS)
    for check in (Q.NEGATIVE_WEIGHT, Q.ACTUAL_BEFORE, Q.DUPLICATE_COSTS, Q.NULL_WEIGHT):
        assert after[check] == 0, check
    assert after[Q.INACTIVE_CARRIER] <= before[Q.INACTIVE_CARRIER]

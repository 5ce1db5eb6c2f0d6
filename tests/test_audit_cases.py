"""Audit checks, key reports and route slices on a few rows with known faults.

All rows are made up for the test; what each one breaks is said beside it.
"""

import datetime as dt

import pytest
from helpers import carrier, cost, delay, model, route, shipment
from haulwise.operators import quality as Q

DAY = dt.date(2024, 3, 10)


@pytest.fixture(scope="module")
def faulty(spark):
    waiting = shipment(14, weight=14, status="pending")
    return model(
        spark,
        carriers=[carrier(1), carrier(2, is_active=False)],
        routes=[route(1), route(2, km=0), route(3, distance_km=None)],
        shipments=[
            shipment(1), shipment(2),  # equal but for the id
            shipment(3, weight=None, actual_delivery=None),  # delivered, but no weight or date
            shipment(4, weight=-5),
            shipment(5, weight=40000), shipment(6, weight=40000.01),  # only the second is too heavy
            shipment(7, weight=7, actual=DAY - dt.timedelta(days=1)),
            shipment(8, weight=8, status="in_transit", expected=DAY - dt.timedelta(days=1)),
            shipment(9, weight=9, carrier_id=9), shipment(10, weight=10, carrier_id=None),
            shipment(11, weight=11, route_id=9),
            shipment(12, weight=12, carrier_id=2),
            shipment(13, weight=13, status="cancelled"),  # needs no cost
            waiting, waiting,  # stored twice, without cost
            shipment(15, weight=15, actual=DAY + dt.timedelta(days=10)),  # late
        ],
        costs=[cost(i, i, fuel=-1.0 if i == 2 else 10.0) for i in [*range(1, 13), 15]] + [cost(20, 1)],
        delays=[delay(1, 1), delay(2, 99), delay(3, 15), delay(4, 14)],
    )


FOUND = {
    Q.NULL_WEIGHT: 1, Q.DELIVERED_NO_DATE: 1, Q.MISSING_COST: 2, Q.BAD_DISTANCE: 2,
    Q.NEGATIVE_WEIGHT: 1, Q.OVERWEIGHT: 1, Q.NEGATIVE_COST: 1, Q.ACTUAL_BEFORE: 1,
    Q.EXPECTED_BEFORE: 1, Q.DUPLICATE_COSTS: 1, Q.NEAR_DUPLICATES: 2, Q.ORPHAN_CARRIER: 2,
    Q.ORPHAN_ROUTE: 1, Q.ORPHAN_DELAY: 1, Q.INACTIVE_CARRIER: 1,
    Q.DELAY_NOT_LATE: 3,  # delay 1, and delay 4 with both copies of its shipment
}


def test_audit_counts_each_fault(faulty):
    assert dict(map(tuple, Q.audit(faulty).collect())) == FOUND


@pytest.mark.parametrize("check", Q.AUDIT_CHECKS)
def test_single_check_agrees(faulty, check):
    assert [tuple(r) for r in Q.audit_check(faulty, check).collect()] == [(check, FOUND[check])]


def test_single_checks_find_nothing_in_empty_tables(spark):
    for check in (Q.MISSING_COST, Q.NEGATIVE_COST):
        assert [tuple(r) for r in Q.audit_check(model(spark), check).collect()] == [(check, 0)]


def test_repeated_keys_and_broken_references(faulty):
    assert {tuple(r) for r in Q.duplicate_keys(faulty).collect()} == {
        ("shipments", "shipment_id", 14, 2), ("costs", "shipment_id", 1, 2)}
    assert {tuple(r) for r in Q.foreign_key_violations(faulty).collect()} == {
        ("shipments", 9, "carrier_id", 9), ("shipments", 11, "route_id", 9), ("delays", 2, "shipment_id", 99)}


def test_import_gives_all_reporting_objects(spark, faulty, tmp_path):
    from haulwise.plans import layers

    objects = layers.import_snapshot(spark, faulty, str(tmp_path / "snapshot"))
    assert set(objects) == {*layers.TABLES, *layers.VIEW_OBJECTS}
    assert objects["shipments"].count() == 15 and spark.table("vw_kpi_summary").count() > 0


def test_missing_keys_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(Q, "KEYS_PER_TASK", 100)
    references = spark.range(1, 2001).selectExpr("IF(id % 10 = 0, NULL, id) AS shipment_id")
    missing = Q.missing_keys([references, references], spark.range(1991).withColumnRenamed("id", "shipment_id"))
    assert missing.rdd.getNumPartitions() == 60
    assert sorted(r.value for r in missing.collect()) == list(range(1991, 2000))

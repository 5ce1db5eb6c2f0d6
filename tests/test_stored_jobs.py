"""Jobs on stored layers, and plans that must not shuffle shipments needlessly."""

from helpers import carrier, cost, delay, model, route, shipment
from haulwise.operators import cleansing
from haulwise.plans import layers


def stored_raw(spark):
    """A small made-up feed with a missing weight, a copy and a zero cost row."""
    m = model(spark, [carrier(1), carrier(2, is_active=False)], [route(1)],
              [shipment(1), shipment(1), shipment(2, weight=None), shipment(3, carrier_id=2, weight=-50.0)],
              [cost(1, 1), cost(2, 1), cost(3, 2, fuel=0.0), cost(4, 3)], [delay(1, 1), delay(1, 1)])
    path = layers.layers.new_version(layers._base(spark, "raw-test", None))
    layers.layers.write_all(path, m.tables())
    return path


def test_medians_do_not_shuffle_shipments_by_cargo_type(spark):
    m = layers.load_model(spark, stored_raw(spark))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        done = cleansing.impute_missing_weights(m.unique_shipments())
        done.collect()
        plan = done._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line for line in plan.splitlines() if "Join [cargo_type" in line and "LeftOuter" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)

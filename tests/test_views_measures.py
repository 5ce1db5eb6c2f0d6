import datetime as dt
from decimal import Decimal
from haulwise.operators import views as V
from helpers import carrier, cost, delay, model, route, shipment


def test_cost_per_km_rounds_exactly_and_nulls_zero_distance(spark):
    m = model(spark, carriers=[carrier(1)], routes=[route(1, km=200.0), route(2, km=0.0)],
              shipments=[shipment(1, route_id=1), shipment(2, route_id=2)],
              costs=[cost(1, 1, fuel=1.13), cost(2, 2, fuel=1.13)])
    rows = {r["shipment_id"]: r["cost_per_km"] for r in V.cost_per_km(m).collect()}
    assert rows == {1: Decimal("0.0057"), 2: None}


def test_on_time_rate_is_decimal_exact(spark):
    ships = [shipment(i, actual=dt.date(2024, 3, 12) if i <= 23 else dt.date(2024, 3, 20))
             for i in range(1, 161)]
    m = model(spark, carriers=[carrier(1)], routes=[route(1)], shipments=ships)
    rates = {r["carrier_on_time_rate_pct"] for r in V.on_time(m).collect()}
    assert rates == {Decimal("14.38")}


def two_delays(spark):
    return model(spark, carriers=[carrier(1)], routes=[route(1)],
                 shipments=[shipment(1)], costs=[cost(1, 1, fuel=100.0)],
                 delays=[delay(1, 1), delay(2, 1)])


def test_delay_join_repeats_costs_unless_deduplicated(spark):
    m = two_delays(spark)
    t = V.monthly_trends(m).first()
    assert (t["shipment_count"], t["total_cost"]) == (2, Decimal("200.00"))
    k = V.kpi_summary(m).first()
    assert (k["total_shipments"], k["total_cost_eur"]) == (1, Decimal("200.00"))
    t = V.monthly_trends(m, dedupe_delays=True).first()
    assert (t["shipment_count"], t["total_cost"], t["delay_incidents"]) == (1, Decimal("100.00"), 2)
    k = V.kpi_summary(m, dedupe_delays=True).first()
    assert (k["total_shipments"], k["total_cost_eur"]) == (1, Decimal("100.00"))


def test_previous_cost_is_the_previous_row_of_carrier_and_route_type(spark):
    routes = [route(1, dest_country="DE"), route(2, dest_country="FR")]
    ships = [shipment(1, route_id=1, date=dt.date(2024, 1, 5)),
             shipment(2, route_id=2, date=dt.date(2024, 1, 6)),
             shipment(3, route_id=1, date=dt.date(2024, 4, 5))]
    costs = [cost(1, 1, fuel=100.0), cost(2, 2, fuel=50.0), cost(3, 3, fuel=75.0)]
    m = model(spark, carriers=[carrier(1)], routes=routes, shipments=ships, costs=costs)
    rows = V.monthly_trends(m).orderBy("month", "dest_country").collect()
    assert [r["prev_month_cost"] for r in rows] == [None, Decimal("100.00"), Decimal("50.00")]
    assert [r["mom_cost_change_pct"] for r in rows] == [None, Decimal("-50.00"), Decimal("50.00")]

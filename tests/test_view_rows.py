"""The per-shipment views against rows and rates worked out by hand, also when one
carrier holds most of the deliveries."""

import datetime as dt
from decimal import Decimal

import pytest

from haulwise.operators import views
from helpers import carrier, cost, model, route, shipment

JANUARY, MARCH = dt.date(2024, 1, 10), dt.date(2024, 3, 10)


@pytest.mark.parametrize("times", [1, 400])
def test_on_time_rates_of_carrier_route_and_month_differ(spark, times):
    """(carrier, route, month, on time) of each delivery; carrier 1 repeats its deliveries ``times`` times."""
    deliveries = [(1, 1, JANUARY, True), (1, 1, MARCH, True), (1, 2, MARCH, False), (1, 1, JANUARY, True)] * times
    deliveries += [(2, 2, MARCH, False), (2, 1, JANUARY, False), (2, 2, JANUARY, True)]
    late = lambda day, on_time: day + dt.timedelta(days=2 if on_time else 5)
    rows = [shipment(i, c, r, day, actual=late(day, on_time)) for i, (c, r, day, on_time) in enumerate(deliveries)]
    rows += [rows[0]] * times  # copies of one shipment count once
    rows.append(shipment(10**6, status="in_transit"))
    got = views.on_time(model(spark, [carrier(1), carrier(2)], [route(1), route(2)], rows)).collect()

    def rate(column, value):
        chosen = [d[3] for d in deliveries if d[column] == value]
        return (Decimal(100 * sum(chosen)) / len(chosen)).quantize(Decimal("0.01"))

    assert len(got) == len(deliveries)
    for r in got:
        c, way, day, on_time = deliveries[r.shipment_id]
        assert (r.is_on_time, r.days_late) == (int(on_time), 0 if on_time else 3)
        assert (r.carrier_on_time_rate_pct, r.route_on_time_rate_pct, r.monthly_on_time_rate_pct) == (
            rate(0, c), rate(1, way), rate(2, day))
    assert len({(r.carrier_on_time_rate_pct, r.route_on_time_rate_pct, r.monthly_on_time_rate_pct) for r in got}) > 3


def costed(spark):
    """Live, cancelled, lost and uncosted shipments; one has two cost rows, one an unknown carrier."""
    ships = [shipment(1, weight=50.0), shipment(1, weight=50.0), shipment(2, 2, 2, MARCH, 0.0, cargo_type="fragile"),
             shipment(3, weight=None, cargo_type=None), shipment(4, status="cancelled"), shipment(5, status="lost"),
             shipment(6, status=None), shipment(7, carrier_id=99), shipment(8)]
    costs = [cost(1, 1, 10.0, 2.5), cost(2, 1, 20.0), cost(3, 2, 7.0), cost(4, 3, 5.0), cost(5, 8, 0.0), cost(6, 8, toll=None)]
    costs += [cost(10 + i, i) for i in (4, 5, 6, 7)]
    return model(spark, [carrier(1), carrier(2, country_code="DE")], [route(1, 200.0), route(2, 0.0)], ships, costs)


def test_cost_rows_of_live_shipments(spark):
    rows = {(r.shipment_id, r.total_cost): r for r in views.cost_per_km(costed(spark)).collect()}
    d = Decimal
    expected = {(1, d("12.50")): (d("0.0625"), d("0.2500")), (1, d("20.00")): (d("0.1000"), d("0.4000")),
                (2, d("7.00")): (None, None), (3, d("5.00")): (d("0.0250"), None)}
    assert {k: (r.cost_per_km, r.cost_per_kg) for k, r in rows.items()} == expected
    two = rows[2, d("7.00")]
    assert (two.carrier_country, two.shipment_month, two.shipment_quarter, two.shipment_year) == (
        "DE", dt.date(2024, 3, 1), dt.date(2024, 1, 1), 2024)

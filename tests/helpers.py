"""Small builders for hand-made freight tables in tests.

Every carrier, route, shipment, cost and delay built here is made up for the
tests; names, emails and amounts are placeholders, not real records.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from haulwise.model import Model
from haulwise.sources import schemas

T0 = dt.datetime(2024, 1, 1)


def table(spark: SparkSession, name: str, rows: list[dict]):
    """A table with the declared schema; omitted columns are NULL."""
    cols = [c for c, _, _ in schemas.table_columns(name)]
    data = [tuple(_coerce(r.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.schema(name))


def _coerce(v):
    if isinstance(v, float):
        return Decimal(str(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def model(spark: SparkSession, carriers=(), routes=(), shipments=(), costs=(), delays=()) -> Model:
    return Model(
        carriers=table(spark, "carriers", list(carriers)),
        routes=table(spark, "routes", list(routes)),
        shipments=table(spark, "shipments", list(shipments)),
        costs=table(spark, "costs", list(costs)),
        delays=table(spark, "delays", list(delays)),
    )


def carrier(i, **kw):
    base = dict(carrier_id=i, carrier_name=f"Carrier {i}", country_code="PL",
                carrier_type="road", is_active=True, created_at=T0)
    base.update(kw)
    return base


def route(i, km=100.0, **kw):
    base = dict(route_id=i, origin_city="A", origin_country="PL", dest_city="B",
                dest_country="DE", distance_km=Decimal(str(km)), route_type="international",
                created_at=T0)
    base.update(kw)
    return base


def shipment(i, carrier_id=1, route_id=1, date=dt.date(2024, 3, 10), weight=100.0,
             status="delivered", expected=None, actual=None, **kw):
    expected = expected or date + dt.timedelta(days=2)
    base = dict(shipment_id=i, carrier_id=carrier_id, route_id=route_id, shipment_date=date,
                weight_kg=None if weight is None else Decimal(str(weight)), cargo_type="general",
                expected_delivery=expected,
                actual_delivery=actual if actual is not None or status != "delivered" else expected,
                status=status, created_at=T0)
    base.update(kw)
    return base


def money(x):
    return None if x is None else Decimal(str(x))


def cost(i, shipment_id, fuel=10.0, toll=0.0, labour=0.0, other=0.0, **kw):
    base = dict(cost_id=i, shipment_id=shipment_id, fuel_cost=money(fuel), toll_cost=money(toll),
                labour_cost=money(labour), other_cost=money(other), currency="EUR",
                recorded_at=T0)
    base.update(kw)
    return base


def delay(i, shipment_id, days=1, reason="weather", cost=None, **kw):
    base = dict(delay_id=i, shipment_id=shipment_id, delay_days=days, delay_reason=reason,
                delay_cost=None if cost is None else Decimal(str(cost)), reported_at=T0)
    base.update(kw)
    return base

"""Declared schemas of the five freight tables, with column descriptions.

Keys are ``bigint`` so ids can pass 2^31. Every column is nullable in the raw
layer: the declared rules (NOT NULL, allowed values, ranges, lengths) are
reported by :mod:`haulwise.operators.quality`, never enforced on load, so no
row is silently rejected.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLES = ("carriers", "routes", "shipments", "costs", "delays")

# (column, type, description) per table, in stored order.
_COLUMNS: dict[str, list[tuple[str, str, str]]] = {
    "carriers": [
        ("carrier_id", "bigint", "Carrier key"),
        ("carrier_name", "string", "Company name, up to 100 characters"),
        ("country_code", "string", "Two-letter country of the carrier"),
        ("carrier_type", "string", "Transport mode: road, rail, air or sea"),
        ("contact_email", "string", "Contact address, up to 150 characters; optional"),
        ("is_active", "boolean", "Whether the carrier still takes shipments"),
        ("created_at", "timestamp_ntz", "Load time"),
    ],
    "routes": [
        ("route_id", "bigint", "Route key"),
        ("origin_city", "string", "Origin city, up to 100 characters"),
        ("origin_country", "string", "Two-letter origin country"),
        ("dest_city", "string", "Destination city, up to 100 characters"),
        ("dest_country", "string", "Two-letter destination country"),
        ("distance_km", "decimal(8,2)", "Route length in km, above 0"),
        ("route_type", "string", "domestic or international"),
        ("created_at", "timestamp_ntz", "Load time"),
    ],
    "shipments": [
        ("shipment_id", "bigint", "Shipment key"),
        ("carrier_id", "bigint", "Carrier that moves the shipment"),
        ("route_id", "bigint", "Route of the shipment"),
        ("shipment_date", "date", "Dispatch day"),
        ("weight_kg", "decimal(10,2)", "Gross weight in kg, above 0"),
        ("volume_m3", "decimal(10,3)", "Volume in cubic metres; optional"),
        ("cargo_type", "string", "general, refrigerated, hazardous, fragile or oversized"),
        ("expected_delivery", "date", "Promised delivery day"),
        ("actual_delivery", "date", "Actual delivery day; empty until delivered"),
        ("status", "string", "in_transit, delivered, cancelled or lost"),
        ("created_at", "timestamp_ntz", "Load time"),
    ],
    "costs": [
        ("cost_id", "bigint", "Cost row key, in recording order"),
        ("shipment_id", "bigint", "Shipment the cost belongs to"),
        ("fuel_cost", "decimal(10,2)", "Fuel cost, EUR"),
        ("toll_cost", "decimal(10,2)", "Toll cost, EUR"),
        ("labour_cost", "decimal(10,2)", "Labour cost, EUR"),
        ("other_cost", "decimal(10,2)", "Other cost, EUR"),
        ("currency", "string", "Currency label, never converted"),
        ("recorded_at", "timestamp_ntz", "Booking time"),
    ],
    "delays": [
        ("delay_id", "bigint", "Delay incident key"),
        ("shipment_id", "bigint", "Delayed shipment; a shipment may have several"),
        ("delay_days", "int", "Days lost, above 0"),
        ("delay_reason", "string", "Cause of the delay"),
        ("delay_cost", "decimal(10,2)", "Extra cost of the delay; optional"),
        ("reported_at", "timestamp_ntz", "Report time"),
    ],
}

TOTAL_COST_DESCRIPTION = "fuel + toll + labour + other cost; excludes delay cost"


def table_columns(name: str) -> list[tuple[str, str, str]]:
    return list(_COLUMNS[name])


def schema(name: str) -> T.StructType:
    """The declared StructType of one raw table, with descriptions as metadata."""
    return T.StructType([
        T.StructField(col, _parse(typ), True, {"comment": desc})
        for col, typ, desc in _COLUMNS[name]
    ])


def key_column(name: str) -> str:
    return _COLUMNS[name][0][0]


def _parse(typ: str) -> T.DataType:
    simple = {
        "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
        "boolean": T.BooleanType(), "date": T.DateType(),
        "timestamp_ntz": T.TimestampNTZType(),
    }
    if typ in simple:
        return simple[typ]
    precision, scale = typ[len("decimal("):-1].split(",")
    return T.DecimalType(int(precision), int(scale))

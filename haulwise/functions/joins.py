"""Broadcasts behind a size check.

A side is broadcast only when a proven upper bound on its row count is within
:data:`BROADCAST_ROW_LIMIT`; beyond it the join stays an ordinary shuffle
join. Bounds come from the data model, for example "one row per carrier"
(the carriers table's row count) or "one row per calendar month" (a date
holds at most :data:`MAX_MONTHS` distinct months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: a few tens of MB for the narrow rate and
# mapping tables broadcast here.
BROADCAST_ROW_LIMIT = 2_000_000
# Distinct first-of-month dates a DATE column can hold (years 1-9999).
MAX_MONTHS = 12 * 9999


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when ``max_rows`` bounds its size within
    the limit; otherwise unchanged, so Spark plans a shuffle join."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROW_LIMIT else df

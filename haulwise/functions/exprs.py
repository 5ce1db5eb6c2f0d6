"""Column expressions shared by every operator.

All money and distance arithmetic stays in decimals so that rounding is exact
and half away from zero (Spark's ``round`` on decimals is HALF_UP). Ratios go
through ``try_divide`` so a zero divisor gives NULL instead of an error under
ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four cost components; their sum is a cost row's total. Delay cost is
# never part of it.
COST_PARTS = ("fuel_cost", "toll_cost", "labour_cost", "other_cost")

# Allowed values of the enumerated columns, exactly as the declared schema
# declares them (case and spaces count).
CARRIER_TYPES = ("road", "rail", "air", "sea")
ROUTE_TYPES = ("domestic", "international")
CARGO_TYPES = ("general", "refrigerated", "hazardous", "fragile", "oversized")
STATUSES = ("in_transit", "delivered", "cancelled", "lost")
DELAY_REASONS = (
    "weather", "customs", "mechanical", "traffic",
    "strike", "recipient_absent", "address_error", "other",
)

MONEY = "decimal(10,2)"


def total_cost(prefix: str = "") -> Column:
    """fuel + toll + labour + other as decimal(10,2); NULL if any part is NULL."""
    parts = [F.col(prefix + c) for c in COST_PARTS]
    return (parts[0] + parts[1] + parts[2] + parts[3]).cast(MONEY)


def sum_money(col: str | Column) -> Column:
    """Exact sum of a money column as decimal(20,2), accumulated in integer cents.

    A sum of decimal(10,2) is decimal(20,2), wider than a long holds, so Spark
    would keep arbitrary-precision buffers; summing cents as ``bigint`` keeps
    compact 8-byte buffers in the map-side combine and the shuffle (exact up to
    about 9e16 EUR per group) and converts once at the end. NULL when no value
    is known, like ``sum``.
    """
    cents = F.sum((_c(col) * 100).cast("bigint"))
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")


def month_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "month")


def quarter_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "quarter")


# Operand type for decimal division. Spark sizes a quotient's scale from the
# operands' precision; sums come out at precision 38, which would leave only 6
# fractional digits and round twice. 20 integer digits hold any money sum.
RATIO_OPERAND = "decimal(24,4)"


def ratio(num: str | Column, den: str | Column, scale: int) -> Column:
    """num / den rounded half away from zero; NULL when den is 0 or NULL."""
    q = F.try_divide(_c(num).cast(RATIO_OPERAND), _c(den).cast(RATIO_OPERAND))
    return F.round(q, scale)


def pct(part: str | Column, whole: str | Column, scale: int) -> Column:
    """100 * part / whole for counts, in decimals, rounded; NULL on a zero whole."""
    q = F.try_divide(_c(part).cast("decimal(20,0)"), _c(whole).cast("decimal(20,0)"))
    return F.round(q * F.lit(100), scale)


def pct_of(part: str | Column, whole: str | Column, scale: int) -> Column:
    """100 * part / whole for decimal amounts, rounded; NULL on a zero whole."""
    q = F.try_divide(_c(part).cast(RATIO_OPERAND), _c(whole).cast(RATIO_OPERAND))
    return F.round(q * F.lit(100), scale)


def mean(col: str | Column, scale: int) -> Column:
    """Mean of a decimal column rounded once, straight from sum / count.

    ``avg`` would first round to its own result scale and then be rounded
    again; dividing the exact sum avoids that double rounding.
    """
    c = _c(col)
    return F.round(F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)")), scale)


def is_status_ci(col: str | Column, value: str) -> Column:
    """Case-insensitive status comparison, as the report's measures compare text."""
    return F.coalesce(F.lower(_c(col)) == F.lit(value), F.lit(False))


def on_time_blank(actual: str = "actual_delivery", expected: str = "expected_delivery") -> Column:
    """actual <= expected where a missing date counts as earlier than any date."""
    a, e = F.col(actual), F.col(expected)
    return a.isNull() | (e.isNotNull() & (a <= e))


def late_blank(actual: str = "actual_delivery", expected: str = "expected_delivery") -> Column:
    """actual > expected where a missing date counts as earlier than any date."""
    a, e = F.col(actual), F.col(expected)
    return a.isNotNull() & (e.isNull() | (a > e))


def flag(cond: Column) -> Column:
    """1 where the condition is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


_SPLIT = re.compile(r",\s+")


def columns(ddl: str) -> list[tuple[str, str]]:
    """Parse ``"a bigint, b decimal(10,2)"`` into ``[(name, type), ...]``."""
    out = []
    for item in _SPLIT.split(ddl.strip()):
        name, typ = item.split(None, 1)
        out.append((name, typ))
    return out


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the listed columns in order, cast to the listed types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns(ddl)])


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col

"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
import os
from pathlib import Path

import duckdb

TABLES = ("carriers", "routes", "shipments", "costs", "delays", "booking_feed")
SQL_DIR = Path(__file__).resolve().parent.parent / "haulwise" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{root}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return d.normalize() if d != 0 else Decimal(0)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (dt.date, dt.datetime, str)):
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def diff(spark_df, sql: str, root: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows, else a short description."""
    got = rows_of(spark_df.collect())
    con = duck(root)
    want = rows_of(con.sql(sql).fetchall())
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")

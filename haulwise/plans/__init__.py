"""Runnable jobs over a folder of raw tables, and the reference SQL that
states what many of them return."""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """DuckDB SQL over views named like the five tables that computes ``name``."""
    return files(__name__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in files(__name__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))

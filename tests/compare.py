"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("stock_ticks", "coin_ticks", "quote_topic", "bronze_objects", "api_responses")


def duck(root: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) or math.isnan(float(b)):
            return math.isnan(float(a)) and math.isnan(float(b))
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str], rel: float = 1e-9) -> None:
    """Same multiset of rows, doubles equal within ``rel``."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for ra, re_ in zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, rel), f"{c}: {x!r} != {y!r} in {ra} vs {re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[tuple], list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()], cols

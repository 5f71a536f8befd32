"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from vitrine.sources.raw import RAW_TABLES


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert that the Spark DataFrame and the SQL return the same rows, in any order."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"rows differ:\n spark {g}\n duck  {e}"
    return len(got)

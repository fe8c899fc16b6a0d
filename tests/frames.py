"""Comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(records) -> list[tuple]:
    rows = [tuple(norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    return bag(tuple(r) for r in df.collect())


def assert_same_as_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    rel = con.sql(sql)
    assert df.columns == list(rel.columns)
    expected = rel.fetchall()
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(norm(v) for v in r) for r in got] == [tuple(norm(v) for v in r) for r in expected]
    else:
        assert bag(got) == bag(expected)

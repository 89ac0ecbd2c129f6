"""Row-set comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, Row


def normalize(value):
    """Plain comparable Python values: tuples for rows, lists and dicts; UTC-naive datetimes."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect()]


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(normalize(row[i]) for i in idx) for row in rel.fetchall()]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y), f"row differs:\n  spark:    {x}\n  expected: {y}"


def assert_matches_sql(df: DataFrame, con, sql: str) -> None:
    """The DataFrame holds exactly the rows of the SQL, as a multiset, column by column."""
    columns = df.columns
    assert_same_rows(spark_rows(df, columns), sql_rows(con, sql, columns))

"""Calendars and zero filling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def day_calendar(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def month_calendar(spark: SparkSession, first: dt.date, last: dt.date, name: str = "month") -> DataFrame:
    """One row per month start from the month of ``first`` to that of ``last``."""
    start = first.replace(day=1)
    end = last.replace(day=1)
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    months = F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))
    return spark.range(1).select(F.explode(months).alias(name))


def with_categories(calendar: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    """Every calendar row once per category of a small fixed list."""
    return calendar.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def zero_fill(
    metrics: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Give every calendar key a row, with 0 in ``columns`` where no metric exists.

    Metric rows outside the calendar are dropped.
    """
    joined = calendar.join(metrics, on=list(keys), how="left")
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast(metrics.schema[c].dataType) for c in columns}
    return joined.withColumns(fills).select(*keys, *[c for c in metrics.columns if c not in keys])

"""Restating a range of days in a day-partitioned report table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.calendar import day_calendar


def report_restate(
    fresh: DataFrame,
    target: str,
    start: dt.date,
    end: dt.date,
    keys: Sequence[str],
    day: str = "day",
) -> None:
    """Replace the days ``start``..``end`` of the table at ``target`` with ``fresh``.

    Only the partitions of those days are overwritten (dynamic partition overwrite),
    so older history stays frozen; this also serves as a backfill. A day of the range
    without fresh rows receives a single placeholder row whose ``keys`` are NULL,
    which clears its old rows; ``read_report_table`` hides placeholders. Repeating a
    restatement leaves the table unchanged.
    """
    spark = fresh.sparkSession
    in_range = fresh.filter(F.col(day).between(F.lit(start), F.lit(end)))
    empty_days = day_calendar(spark, start, end, day).join(in_range.select(day).distinct(), day, "left_anti")
    placeholders = empty_days.select(*[F.lit(None).cast(in_range.schema[c].dataType).alias(c) for c in in_range.columns if c != day], day)
    rows = in_range.unionByName(placeholders).hint("rebalance", spark.sparkContext.defaultParallelism, day)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(target)
    )


def write_report_table(report: DataFrame, target: str, day: str = "day") -> None:
    """Store a report partitioned by day (rebalanced, so each day gets few files)."""
    tasks = report.sparkSession.sparkContext.defaultParallelism
    report.hint("rebalance", tasks, day).write.mode("error").partitionBy(day).parquet(target)


def read_report_table(spark: SparkSession, target: str, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The rows of a day-partitioned report, without restatement placeholders."""
    stored = spark.read.parquet(target)
    placeholder = reduce(lambda a, b: a & b, [F.col(k).isNull() for k in keys])
    return stored.filter(~placeholder).select(*columns)

"""Series windows over one-row-per-day tables: carry forward, running totals, changes.

Every window here runs on aggregated data (one row per key and day), so a
partition holds at most one row per day of the reported span.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    columns: Sequence[str],
    bridge_gaps: bool = False,
) -> DataFrame:
    """Replace NULLs with the last earlier non-NULL value of the same key.

    Leading NULLs stay NULL and 0 is a real value. Unless ``bridge_gaps`` is set, a
    missing day breaks the chain: values are carried only within runs of
    consecutive days.
    """
    partition = list(keys)
    if not bridge_gaps:
        run = F.date_sub(F.col(day), F.row_number().over(Window.partitionBy(*keys).orderBy(day)))
        df = df.withColumn("_run", run)
        partition.append("_run")
    w = Window.partitionBy(*partition).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns})
    return filled.drop("_run") if not bridge_gaps else filled


def running_total(column: str, keys: Sequence[str], order: str) -> Column:
    """Cumulative sum of ``column`` up to and including the current row."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(column).over(w)


def previous_value(column: str, keys: Sequence[str], order: str) -> Column:
    """Value of ``column`` on the previous row of the same key."""
    return F.lag(column).over(Window.partitionBy(*keys).orderBy(order))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add named derived columns, evaluated for every row."""
    return df.withColumns(dict(exprs))


def cumulative_difference(
    current: DataFrame, previous: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """The current cumulative snapshot with ``value`` less that of the previous one.

    Only keys of the current snapshot appear; a key missing from the previous one
    counts from 0, and negative differences are kept.
    """
    earlier = previous.select(*keys, F.col(value).alias("_previous"))
    joined = current.join(earlier, on=list(keys), how="left")
    return joined.withColumn(value, F.col(value) - F.coalesce(F.col("_previous"), F.lit(0))).select(*current.columns)

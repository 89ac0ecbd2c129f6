"""Keyed merges of updates into report tables.

Each merge is a single join of the report with the (much smaller) updates. Update
keys are expected to be unique; report keys stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCHED = "_update_matched"


def _prefixed(updates: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return updates.select(
        *keys,
        *[F.col(c).alias(f"_new_{c}") for c in columns],
        F.lit(True).alias(_MATCHED),
    )


def report_update(report: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of report rows whose key has an update.

    Unknown update keys are skipped; other columns and unmatched rows are untouched.
    """
    joined = report.join(_prefixed(updates, keys, columns), on=list(keys), how="left")
    matched = F.col(_MATCHED).isNotNull()
    new_values = {c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    return joined.withColumns(new_values).select(*report.columns)


def report_upsert(report: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Update report rows by key and append rows for unknown keys.

    A NULL update value writes nothing: the old value stays (NULL for appended rows).
    Appended rows have NULL in every column the updates do not carry.
    """
    joined = report.join(_prefixed(updates, keys, columns), on=list(keys), how="full_outer")
    new_values = {c: F.coalesce(F.col(f"_new_{c}"), F.col(c)) for c in columns}
    return joined.withColumns(new_values).select(*report.columns)


def _normalized_month(label: Column) -> Column:
    return F.lower(F.trim(label))


def report_update_composite(
    report: DataFrame,
    updates: DataFrame,
    month_col: str,
    period_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Update rows matched on month label (trimmed, any case) and period label (trimmed).

    Report labels are returned as they were.
    """
    month_key, period_key = "_month_key", "_period_key"
    keyed_report = report.withColumns(
        {month_key: _normalized_month(F.col(month_col)), period_key: F.trim(F.col(period_col))}
    )
    keyed_updates = updates.select(
        _normalized_month(F.col(month_col)).alias(month_key),
        F.trim(F.col(period_col)).alias(period_key),
        *columns,
    )
    joined = keyed_report.join(
        _prefixed(keyed_updates, [month_key, period_key], columns), on=[month_key, period_key], how="left"
    )
    matched = F.col(_MATCHED).isNotNull()
    new_values = {c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    return joined.withColumns(new_values).select(*report.columns)


def report_update_block(
    report: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Write a block of cells at once, truncating values toward zero to integers.

    Unlike ``report_upsert``, a NULL update value clears the old cell.
    """
    truncated = updates.withColumns({c: F.col(c).cast("double").cast("bigint") for c in columns})
    merged = report_update(report, truncated, keys, columns)
    return merged.withColumns({c: F.col(c).cast("bigint") for c in columns})


def update_cells(
    report: DataFrame, cells: DataFrame, key: str, appended: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Write single ``cells`` (key, metric, value) into a wide report; returns (report, cells written).

    Exactly those cells change. A key that the report lacks is appended for the metrics in
    ``appended``, with NULL in the other columns; all other cells of such a key are left out.
    A NULL value writes nothing. Each cell occurs once.
    """
    known = report.select(key, F.lit(True).alias("_known")).distinct()
    written = (
        cells.where("value IS NOT NULL")
        .join(known, key, "left")
        .where(F.col("_known") | F.col("metric").isin(list(appended)))
        .select(*cells.columns)
    )
    metrics = [name for name in report.columns if name != key]
    value = lambda name: F.max(F.when(F.col("metric") == name, F.col("value"))).cast(report.schema[name].dataType).alias(name)
    return report_upsert(report, written.groupBy(key).agg(*map(value, metrics)), [key], metrics), written

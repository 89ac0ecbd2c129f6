"""Daily counters over versioned documents, kept current as new versions arrive.

Three tables under a target folder hold what is known; each batch adds its part:

* ``documents``: for each document of the batch, its newest version and what that version
  adds to each day. A later batch's entry replaces an earlier one.
* ``counters``: what the batch changed, per day and counted key; their sum is the present state.
* ``report``: the whole report after the batch, one row per day.

In each batch the documents it brings are joined with what they added before. That is taken
back and replaced, wherever the new version belongs. Rows without a version always count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiforge.streaming.batches import batches_before, store_batch, take_arrived_files

#: Days of creation up to which a batch reads only the stored documents created on its own documents' days.
FILTERED_DAYS = 400

#: Rows of a batch whose newest versions one task finds, about; larger batches take more tasks, not more memory.
TASK_ROWS = 200_000


@dataclass(frozen=True)
class DailyCounters:
    """What to count: ``rows`` turns source rows into (_id, version, ts, day, key, amounts), ``report`` sums into a report.

    ``report`` gets the present sums of whole days, per day and key. Rows that count for
    nothing stay in, as their version may replace one that does.
    """

    amounts: Sequence[str]
    rows: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]


def created_day(document: str = "_id"):
    """Day number that the first 8 of an id's 24 hex digits give in seconds; -1 for other ids."""
    seconds = F.conv(F.substring(document, 1, 8), 16, 10).cast("bigint")
    return F.when(F.col(document).rlike("^[0-9a-fA-F]{24}$"), F.floor(seconds / 86_400)).otherwise(-1).cast("int")


def known_contributions(spark: SparkSession, table: str, fresh: DataFrame, batch_id: int) -> DataFrame:
    """What the documents of ``fresh`` added before this batch."""
    days = [row[0] for row in fresh.select("created").distinct().limit(FILTERED_DAYS + 1).collect()]
    stored = batches_before(spark, table, batch_id)
    if len(days) <= FILTERED_DAYS:
        stored = stored.where(F.col("created").isin(days))
    newest = F.max("batch").over(Window.partitionBy("_id"))
    return stored.join(fresh.select("_id").distinct(), "_id", "left_semi").withColumn("newest", newest).where("batch = newest")


def apply_batch(counters: DailyCounters, target: str, lateness: dt.timedelta | None) -> Callable[[DataFrame, int], None]:
    """The step that takes a micro-batch into the tables under ``target``."""
    amounts = list(counters.amounts)
    place = ["_id", "created", "version", "day", "key"]

    def summed(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        return rows.groupBy(*by).agg(*[F.sum(name).alias(name) for name in amounts])

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = counters.rows(batch)
        if lateness:
            seen = batches_before(spark, f"{target}/seen", batch_id).agg(F.max("ts")).first()[0] if batch_id else None
            store_batch(rows.agg(F.max("ts").alias("ts")), f"{target}/seen", batch_id)
            if seen:
                rows = rows.where(F.col("ts").isNull() | (F.col("ts") >= F.lit(seen) - F.lit(lateness)))
        fresh = summed(rows.withColumn("created", created_day()), place).persist()
        both = fresh.select(*place, *amounts)
        if batch_id:
            known = known_contributions(spark, f"{target}/documents", fresh, batch_id).select(*place, *amounts).persist()
            both = both.unionByName(known)
        latest = F.max("version").over(Window.partitionBy("_id"))
        kept = both.repartition(1 + both.count() // TASK_ROWS, "_id").withColumn("latest", latest).where("version IS NULL OR version = latest")
        current = store_batch(summed(kept, place).sortWithinPartitions("created"), f"{target}/documents", batch_id)
        if batch_id:
            current = current.unionByName(known.withColumns({name: -F.col(name) for name in amounts}))
        changed = summed(current.where("day IS NOT NULL"), ["day", "key"]).where(" OR ".join(f"{name} != 0" for name in amounts))
        changes = store_batch(changed.sortWithinPartitions("day"), f"{target}/counters", batch_id)
        days = [row[0] for row in changes.select("day").distinct().collect()]
        if batch_id:
            changes = changes.unionByName(batches_before(spark, f"{target}/counters", batch_id).where(F.col("day").isin(days)).drop("batch"))
        report = counters.report(summed(changes, ["day", "key"]))
        if batch_id:
            before = spark.read.parquet(f"{target}/report/batch={batch_id - 1}")
            report = report.unionByName(before.where(~F.col("day").isin(days)))
        store_batch(report.coalesce(1), f"{target}/report", batch_id)  # a row per day
        fresh.unpersist()
        if batch_id:
            known.unpersist()

    return apply


def run_counters(
    spark: SparkSession,
    counters: DailyCounters,
    schema: str,
    source: str,
    target: str,
    checkpoint: str,
    lateness: dt.timedelta | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Take all files that have arrived under ``source`` into the tables under ``target``.

    Rows whose event time is more than ``lateness`` before the newest of earlier batches are
    dropped; None drops none.
    """
    return take_arrived_files(spark, schema, source, checkpoint, apply_batch(counters, target, lateness), files_per_batch)


def read_report(spark: SparkSession, target: str) -> DataFrame:
    """The report after the last batch."""
    reports = spark.read.parquet(f"{target}/report")
    last = reports.agg(F.max("batch")).first()[0]
    return reports.where(F.col("batch") == last).drop("batch")

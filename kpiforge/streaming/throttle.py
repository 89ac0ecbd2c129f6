"""The download throttle as an incremental job over the access log as it arrives.

An entry waits until the newest time seen is more than the allowed lateness after its own, as
earlier entries may still come. Then its URL's day is decided by the same operator as in
batch, over all of the day's entries that have waited long enough. An entry that comes later
still opens its day again, so its decision can add rows and take others back.

``entries`` holds the tracked requests, ``kept`` the kept entries of the days that a batch
decided; of a day, the last batch's count. Nothing is held in state between batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiforge.plans.downloads import throttled, tracked_entries
from kpiforge.streaming.batches import batches_before, store_batch, take_arrived_files

ACCESS_LOG_SCHEMA = (
    "insertId string, timestamp timestamp, resource struct<type: string>, "
    "httpRequest struct<requestMethod: string, requestUrl: string, status: int, responseSize: bigint, "
    "remoteIp: string, userAgent: string>, severity string"
)
LATENESS = dt.timedelta(hours=6)
NEVER = dt.datetime(1970, 1, 2)


def decided_until(spark: SparkSession, target: str, batch_id: int, lateness: dt.timedelta) -> Column:
    """Entries before this time had waited long enough when batch ``batch_id`` began."""
    newest = batches_before(spark, f"{target}/seen", batch_id).agg(F.max("timestamp")).first()[0] if batch_id else None
    return F.lit(newest or NEVER) - F.lit(lateness)


def days_of(entries: DataFrame) -> list[dt.date]:
    return [row[0] for row in entries.select("day").distinct().collect()]


def throttle_batch(target: str, lateness: dt.timedelta) -> Callable[[DataFrame, int], None]:
    def take(logs: DataFrame, batch_id: int) -> None:
        spark = logs.sparkSession
        before = decided_until(spark, target, batch_id, lateness)
        store_batch(logs.agg(F.max("timestamp").alias("timestamp")), f"{target}/seen", batch_id)
        now = decided_until(spark, target, batch_id + 1, lateness)
        fresh = tracked_entries(logs).select("insertId", "url", "day", "timestamp")
        store_batch(fresh.sortWithinPartitions("day"), f"{target}/entries", batch_id)
        ready = batches_before(spark, f"{target}/entries", batch_id + 1).where(F.col("timestamp") < now)
        changed = days_of(ready.where((F.col("batch") == batch_id) | (F.col("timestamp") >= before)))
        store_batch(throttled(ready.where(F.col("day").isin(changed))), f"{target}/kept", batch_id)

    return take


def run_throttle_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, lateness: dt.timedelta = LATENESS, files_per_batch: int | None = None
) -> StreamingQuery:
    """Take the access-log files that have arrived under ``source`` into the throttled downloads at ``target``."""
    return take_arrived_files(spark, ACCESS_LOG_SCHEMA, source, checkpoint, throttle_batch(target, lateness), files_per_batch)


def read_kept(spark: SparkSession, target: str, ended: bool = False, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The entries kept so far; with ``ended``, the log has ended and those still waiting are decided too."""
    kept = spark.read.parquet(f"{target}/kept")
    last = kept.groupBy("day").agg(F.max("batch").alias("batch"))
    found = kept.join(F.broadcast(last), ["day", "batch"]).select("insertId", "url", "day", "timestamp")  # a row per day
    if not ended:
        return found
    entries = spark.read.parquet(f"{target}/entries")
    batches = entries.agg(F.max("batch")).first()[0] or 0
    waiting = days_of(entries.where(F.col("timestamp") >= decided_until(spark, target, batches + 1, lateness)))
    return found.where(~F.col("day").isin(waiting)).unionByName(throttled(entries.where(F.col("day").isin(waiting))))

"""The event log: latest versions, parsed event time and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.times import parse_event_time, utc_day
from kpiforge.operators.dedup import dedup_latest

EVENT_LOG_COLUMNS = ("_id", "timestamp", "time", "reason", "collectionName", "nid", "contents")


def latest_versions(log: DataFrame) -> DataFrame:
    """Rows of the event log not outranked by a newer load of the same document."""
    return dedup_latest(log.select(*EVENT_LOG_COLUMNS), ["_id"], "timestamp")


def with_event_time(log: DataFrame) -> DataFrame:
    """Adds ``ts`` (parsed from ``time``, NULL when unreadable) and its UTC ``day``."""
    return log.withColumn("ts", parse_event_time(F.col("time"))).withColumn("day", utc_day(F.col("ts")))


def stage_event_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged log, rejects) from a raw event log.

    The staged log holds the latest versions with ``ts`` and ``day``; rows whose
    time is NULL or not in the 'Www Mmm d HH:mm:ss UTC yyyy' form are rejects.
    Event time is parsed once here, for every metric that reads the staged log.
    """
    parsed = with_event_time(latest_versions(log))
    staged = parsed.filter(F.col("ts").isNotNull())
    rejects = parsed.filter(F.col("ts").isNull()).select(*EVENT_LOG_COLUMNS)
    return staged, rejects


def staged_log(log: DataFrame) -> DataFrame:
    """The staged log alone."""
    return stage_event_log(log)[0]


def write_staged_log(staged: DataFrame, rejects: DataFrame, path: str) -> None:
    """Write the staged log partitioned by ``day`` and its rejects beside it.

    Later day filters then prune partitions instead of scanning the whole log. The
    rows are rebalanced by day over the session's parallelism before the write: days
    spread over all tasks, and adaptive execution splits a day too large for one
    task, so each day gets few, evenly sized files whatever the skew.
    """
    tasks = staged.sparkSession.sparkContext.defaultParallelism
    staged.hint("rebalance", tasks, "day").write.mode("overwrite").partitionBy("day").parquet(f"{path}/staged")
    rejects.write.mode("overwrite").parquet(f"{path}/rejects")


def read_staged_log(spark: SparkSession, path: str) -> DataFrame:
    """The staged log written by ``write_staged_log``."""
    return spark.read.parquet(f"{path}/staged")

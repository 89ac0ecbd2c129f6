"""Daily metrics of the event log, kept current as it arrives.

Both jobs equal their batch twins over the newest versions, for any batch boundaries: when a
newer version moves a document to another day, user or event kind, the old one no longer counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiforge.plans import events
from kpiforge.sources.event_log import EVENT_LOG_COLUMNS, with_event_time
from kpiforge.streaming.contributions import DailyCounters, read_report, run_counters

EVENT_LOG_SCHEMA = (
    "_id string, timestamp timestamp, time string, reason string, collectionName string, nid string, contents string"
)
COUNTED = (events.NEW_USERS, events.ARENA_FINISHES, events.REWARD_QUANTITY, events.TICKET_CONSUMPTION, events.GRADE_UPS)


def counted_rows(log: DataFrame, metrics: tuple[events.EventMetric, ...], key: Column, amounts: dict[str, Column]) -> DataFrame:
    """Each row's version, event time and day, the key it counts for, and what it adds."""
    leaves = dict.fromkeys(leaf for metric in metrics for leaf in metric.leaves)
    parsed = with_event_time(log.select(*EVENT_LOG_COLUMNS)).select("*", *[events.leaf_column(leaf) for leaf in leaves])
    return parsed.select("_id", F.col("timestamp").alias("version"), "ts", "day", key.alias("key"), *[c.alias(n) for n, c in amounts.items()])


def selected(metric: events.EventMetric) -> Column:
    return F.coalesce(metric.selects(), F.lit(False)).cast("bigint")


def metric_rows(log: DataFrame) -> DataFrame:
    rows = {f"{metric.name}_rows": selected(metric) for metric in COUNTED}
    sums = {m.name: F.coalesce(F.when(m.selects(), m.value()).cast("bigint"), F.lit(0)) for m in COUNTED if m.kind == "sum"}
    return counted_rows(log, COUNTED, F.lit(None).cast("string"), rows | sums)


def metric_report(sums: DataFrame) -> DataFrame:
    """One row per day that has a row of any metric."""
    values = [F.col(m.name if m.kind == "sum" else f"{m.name}_rows").cast("bigint").alias(m.name) for m in COUNTED]
    return sums.where(F.greatest(*[F.col(f"{m.name}_rows") for m in COUNTED]) > 0).select("day", *values)


METRICS = DailyCounters(
    [f"{metric.name}_rows" for metric in COUNTED] + [metric.name for metric in COUNTED if metric.kind == "sum"], metric_rows, metric_report
)


def login_rows(log: DataFrame) -> DataFrame:
    login = selected(events.ACTIVE_USERS)
    return counted_rows(log, (), F.when(login > 0, F.col("nid")), {"logins": login})


def active_user_report(sums: DataFrame) -> DataFrame:
    """One row per day with a login: its distinct users, unknown ones not counted."""
    return sums.where("logins > 0").groupBy("day").agg(F.count("key").alias("active_users"))


LOGINS = DailyCounters(["logins"], login_rows, active_user_report)


def run_daily_metrics_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, lateness: dt.timedelta = dt.timedelta(days=20), files_per_batch: int | None = None
) -> StreamingQuery:
    """Take the event-log files that have arrived under ``source`` into the daily metrics at ``target``."""
    return run_counters(spark, METRICS, EVENT_LOG_SCHEMA, source, target, checkpoint, lateness, files_per_batch)


def run_active_users_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Take the event-log files that have arrived under ``source`` into the daily active users at ``target``."""
    return run_counters(spark, LOGINS, EVENT_LOG_SCHEMA, source, target, checkpoint, None, files_per_batch)


read_daily_metrics = read_active_users = read_report

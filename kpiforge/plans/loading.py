"""Loading jobs: exported documents into the event log, deduplication and staging."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.merge import report_upsert
from kpiforge.plans.events import ACTIVITY_COLUMNS, DAILY_ACTIVITY, STAGED_LOG_SQL, daily_metrics
from kpiforge.session import new_work_dir
from kpiforge.sinks.event_log import LOAD_ID, append_snapshot, load_id, read_loads, write_new_version
from kpiforge.sources.documents import flatten_documents
from kpiforge.sources.event_log import (
    EVENT_LOG_COLUMNS,
    latest_versions,
    read_staged_log,
    stage_event_log,
    staged_log,
    with_event_time,
    write_staged_log,
)
from kpiforge.sources.tables import read_table

LOADED_AT = dt.datetime(2024, 5, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
LOADED_COLUMNS = ("database",) + EVENT_LOG_COLUMNS


def load_documents(spark: SparkSession, docs: DataFrame, target: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Flatten raw documents, stamp them with ``loaded_at`` and append them per database.

    Returns the rows of this load as stored. The database list is the (small) set
    of distinct source names.
    """
    databases = [r["database"] for r in docs.select("database").distinct().collect()]
    sources = {db: docs.filter(F.col("database") == F.lit(db)).select("doc") for db in databases}
    append_snapshot(sources, f"{target}/log", f"{target}/rejects", loaded_at)
    stored = read_loads(spark, f"{target}/log").filter(F.col(LOAD_ID) == F.lit(load_id(loaded_at)))
    return stored.select(*LOADED_COLUMNS)


def document_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw document export into a fresh event log and return the loaded rows."""
    docs = read_table(spark, tables_dir, "log_documents")
    return load_documents(spark, docs, new_work_dir(spark, "document-load"))


def event_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest version of each document and write the survivors as a new log version."""
    survivors = latest_versions(read_table(spark, tables_dir, "game_events"))
    path = write_new_version(survivors, new_work_dir(spark, "event-log"), uuid.uuid4().hex)
    return spark.read.parquet(path).select(*EVENT_LOG_COLUMNS)


def event_log_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the staged, day-partitioned event log and return it as stored."""
    staged, rejects = stage_event_log(read_table(spark, tables_dir, "game_events"))
    path = new_work_dir(spark, "staged-log")
    write_staged_log(staged, rejects, path)
    return read_staged_log(spark, path).select(*EVENT_LOG_COLUMNS, "ts", "day")


def nightly_load(
    spark: SparkSession, log: DataFrame, docs: DataFrame, target: str, loaded_at: dt.datetime = LOADED_AT, report: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add exported documents to the event log and restate the daily metrics that they change.

    Writes the latest versions of all documents and the bad ones aside, under ``target``.
    Returns the report (by default the metrics before the load) with the changed days restated,
    and the changes as (day, metric, old_value, new_value).
    """
    rows, rejects = flatten_documents(docs, loaded_at)
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    added = log.select(*EVENT_LOG_COLUMNS).unionByName(rows.select(*EVENT_LOG_COLUMNS))
    latest_versions(added).write.mode("overwrite").parquet(f"{target}/log")
    loaded = with_event_time(spark.read.parquet(f"{target}/log")).where("ts IS NOT NULL")

    names = list(ACTIVITY_COLUMNS)
    before = daily_metrics(staged_log(log), DAILY_ACTIVITY)
    old, new = (metrics.select("day", F.struct(*names).alias(side)) for metrics, side in ((before, "old"), (daily_metrics(loaded, DAILY_ACTIVITY), "new")))
    value = lambda side, name: F.coalesce(F.col(f"{side}.{name}"), F.lit(0))
    cells = [F.struct(F.lit(n).alias("metric"), value("old", n).alias("old_value"), value("new", n).alias("new_value")) for n in names]
    both = old.join(new, "day", "full_outer").select("day", F.inline(F.array(*cells))).where("old_value != new_value")
    both.write.mode("overwrite").parquet(f"{target}/changes")
    changes = spark.read.parquet(f"{target}/changes")
    restated = changes.groupBy("day").agg(*[F.max(F.when(F.col("metric") == n, F.col("new_value"))).alias(n) for n in names])
    return report_upsert(before if report is None else report, restated, ["day"], names), changes


def nightly_load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly load of the production documents; returns the daily values that it changed."""
    docs = read_table(spark, tables_dir, "log_documents").where("database = 'production'")
    target = new_work_dir(spark, "nightly-load")
    report, changes = nightly_load(spark, read_table(spark, tables_dir, "game_events"), docs, target)
    report.write.parquet(f"{target}/report")
    return changes


# ---------------------------------------------------------------- reference SQL (DuckDB)

EVENT_LOG_DEDUP_SQL = """
SELECT _id, timestamp, time, reason, collectionName, nid, contents FROM (
  SELECT *, max(timestamp) OVER (PARTITION BY _id) AS latest_version FROM game_events
) WHERE timestamp IS NULL OR _id IS NULL OR latest_version IS NULL OR timestamp = latest_version"""


EVENT_LOG_STAGING_SQL = (
    f"WITH {STAGED_LOG_SQL}\nSELECT _id, timestamp, time, reason, collectionName, nid, contents, ts, day FROM staged"
)

"""Restartable ingest of exported documents into a latest-version event log.

Replaces "load, then deduplicate later": each micro-batch of new document files is flattened,
its bad documents quarantined, and merged into the latest-version table. A batch writes only
what it adds, so its cost follows from its own size and not from that of the log. Four tables
under a target folder hold the log:

* ``rows``: the event-log rows that each batch brought, with their database and load.
* ``outranked``: the documents for which a batch found or brought an older version, and their
  newest version. Older rows of these documents no longer belong to the log.
* ``rejects``: the bad documents.
* ``merged``: the batches that are complete. Readers see no others.

A batch that is run again finds the tables as they were before it, and writes the same folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiforge.sinks.event_log import LOAD_ID, load_id
from kpiforge.sources.documents import RAW_DOCUMENT_SCHEMA, flatten_documents
from kpiforge.sources.event_log import EVENT_LOG_COLUMNS
from kpiforge.streaming.batches import batches_before, store_batch, take_arrived_files

BASE_BATCH = -1


def last_merged(spark: SparkSession, target: str) -> int | None:
    """The last complete batch of the table at ``target``; None if there is no such table yet."""
    try:
        merged = spark.read.schema(f"{LOAD_ID} string, batch int").parquet(f"{target}/merged")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return merged.agg(F.max("batch")).first()[0]


def known_versions(spark: SparkSession, table: str, fresh: DataFrame, batch_id: int) -> DataFrame:
    """``_id`` and ``timestamp`` of the rows that earlier batches brought for the documents of ``fresh``.

    Ids that begin with their creation time let the scan skip the parts of the log that are
    older or newer than all of these documents.
    """
    first, last = fresh.agg(F.min("_id"), F.max("_id")).first()
    stored = batches_before(spark, table, batch_id).where(F.col("_id").between(F.lit(first), F.lit(last)))
    return stored.select("_id", "timestamp").join(fresh.select("_id").distinct(), "_id", "left_semi")


def merge_rows(rows: DataFrame, target: str, batch_id: int, load: str | None) -> None:
    """Add event-log rows (and their ``database``) to the table as batch ``batch_id``."""
    spark = rows.sparkSession
    stamped = rows.select(*EVENT_LOG_COLUMNS, "database", F.lit(load).cast("string").alias(LOAD_ID))
    fresh = store_batch(stamped, f"{target}/rows", batch_id)
    versions = fresh.select("_id", "timestamp")
    if batch_id != BASE_BATCH:
        versions = versions.unionByName(known_versions(spark, f"{target}/rows", fresh, batch_id))
    newest = versions.where("_id IS NOT NULL").groupBy("_id").agg(F.min("timestamp").alias("oldest"), F.max("timestamp").alias("version"))
    store_batch(newest.where("oldest < version").select("_id", "version"), f"{target}/outranked", batch_id)
    store_batch(spark.range(1).select(F.lit(load).cast("string").alias(LOAD_ID)), f"{target}/merged", batch_id)


def merge_documents(target: str, loaded_at: dt.datetime) -> Callable[[DataFrame, int], None]:
    """The step that takes a micro-batch of raw documents into the table at ``target``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = flatten_documents(batch, loaded_at)
        store_batch(rejects, f"{target}/rejects", batch_id)
        merge_rows(rows, target, batch_id, load_id(loaded_at))

    return merge


def run_ingest_stream(
    spark: SparkSession,
    source: str,
    base: DataFrame,
    target: str,
    checkpoint: str,
    loaded_at: dt.datetime,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest every document file available under ``source`` into ``target`` and stop.

    On the first run the target starts as ``base``, an event log.
    """
    if last_merged(spark, target) is None:
        merge_rows(base.withColumn("database", F.lit(None).cast("string")), target, BASE_BATCH, None)
    return take_arrived_files(spark, RAW_DOCUMENT_SCHEMA, source, checkpoint, merge_documents(target, loaded_at), files_per_batch)


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The latest-version event log: every row that no newer version of its document outranks."""
    last = last_merged(spark, target)
    if last is None:
        raise ValueError(f"no latest-version table at {target}")
    rows = batches_before(spark, f"{target}/rows", last + 1)
    outranked = batches_before(spark, f"{target}/outranked", last + 1).select(F.col("_id").alias("document"), "version")
    older = (F.col("_id") == F.col("document")) & (F.col("timestamp") < F.col("version"))
    return rows.join(outranked, older, "left_anti").select(*EVENT_LOG_COLUMNS)

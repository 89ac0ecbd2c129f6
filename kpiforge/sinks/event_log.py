"""Writing the event log: idempotent loads and versioned replacement after deduplication."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.documents import flatten_documents

log = logging.getLogger(__name__)

LOAD_ID = "load_id"


def load_id(loaded_at: dt.datetime) -> str:
    """Partition value naming one load."""
    return loaded_at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def append_snapshot(
    sources: Mapping[str, DataFrame],
    target: str,
    rejects_target: str,
    loaded_at: dt.datetime,
) -> dict[str, str]:
    """Load each source database into the event log at ``target``; returns a status per database.

    Rows are written under (database, load_id) partitions with dynamic partition
    overwrite, so rerunning a load with the same ``loaded_at`` replaces exactly the
    partitions of that load instead of appending twice. Each database is its own
    write: one that fails is reported and the others still load.
    """
    status = {}
    for database, docs in sources.items():
        try:
            rows, rejects = flatten_documents(docs.withColumn("database", F.lit(database)), loaded_at)
            stamp = F.lit(load_id(loaded_at))
            (
                rows.withColumn(LOAD_ID, stamp)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("database", LOAD_ID)
                .parquet(target)
            )
            (
                rejects.withColumn(LOAD_ID, stamp)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("database", LOAD_ID)
                .parquet(rejects_target)
            )
            status[database] = "loaded"
        except Exception as exc:  # one database's failure must not stop the others
            log.error("load of %s failed: %s", database, exc)
            status[database] = f"failed: {exc}"
    return status


def read_loads(spark: SparkSession, target: str) -> DataFrame:
    """Every load in the event log at ``target``."""
    return spark.read.parquet(target)


def write_new_version(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path.

    A replacement never overwrites the data it was computed from: readers move to
    the new version once it is complete.
    """
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("error").parquet(path)
    return path

"""Document loading, deduplication and staging."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pyarrow.parquet as pq
import pytest

from kpiforge.plans import loading
from kpiforge.sources.tables import read_table
from tests.compare import assert_matches_sql

TEXT_FIELDS = ("_id", "time", "reason", "collectionName", "nid")


def brute_documents(tables_dir):
    rows = []
    for r in pq.read_table(f"{tables_dir}/log_documents.parquet").to_pylist():
        try:
            doc = json.loads(r["doc"])
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("_id"), str):
            continue
        values = [doc.get(f) if isinstance(doc.get(f), str) or doc.get(f) is None else str(doc.get(f)) for f in TEXT_FIELDS]
        contents = doc.get("contents")
        rows.append((r["database"], *values, json.dumps(contents, sort_keys=True) if "contents" in doc and contents is not None else None))
    return rows


def _loaded(spark, tables_dir, target):
    docs = read_table(spark, tables_dir, "log_documents")
    return loading.load_documents(spark, docs, target)


def _as_rows(df):
    out = []
    for r in df.collect():
        contents = None if r["contents"] is None else json.dumps(json.loads(r["contents"]), sort_keys=True)
        out.append((r["database"], *[r[f] for f in TEXT_FIELDS], contents))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_document_load_matches_plain_reading(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    loaded = _loaded(spark, tables, tempfile.mkdtemp(prefix="load-"))
    assert sorted(_as_rows(loaded), key=repr) == sorted(brute_documents(tables), key=repr)
    stamps = {r["timestamp"] for r in loaded.select("timestamp").distinct().collect()}
    assert stamps == {loading.LOADED_AT.replace(tzinfo=None)}


def test_rerunning_a_load_adds_nothing(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="load-")
    first = _loaded(spark, odd_dir, target).count()
    again = _loaded(spark, odd_dir, target)
    assert again.count() == first
    later = loading.load_documents(spark, read_table(spark, odd_dir, "log_documents"), target, dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    assert later.count() == first
    assert spark.read.parquet(f"{target}/log").count() == 2 * first


@pytest.mark.parametrize("job,sql", [(loading.event_log_dedup, loading.EVENT_LOG_DEDUP_SQL), (loading.event_log_staging, loading.EVENT_LOG_STAGING_SQL)])
def test_dedup_and_staging_match_reference_sql(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def test_one_failing_database_does_not_stop_the_others(spark):
    from pyspark.sql import functions as F

    from kpiforge.sinks.event_log import append_snapshot

    # Made-up documents; the "broken" source fails while it is being written.
    good = spark.createDataFrame([('{"_id":"a1","time":"Fri Jan 5 03:04:05 UTC 2024","contents":{}}',)], "doc string")
    broken = spark.createDataFrame([("x",)], "doc string").select(F.raise_error(F.lit("source unavailable")).cast("string").alias("doc"))
    target = tempfile.mkdtemp(prefix="load-")
    status = append_snapshot({"qa": broken, "production": good}, f"{target}/log", f"{target}/rejects", loading.LOADED_AT)
    assert status["production"] == "loaded" and status["qa"].startswith("failed")
    stored = spark.read.parquet(f"{target}/log").collect()
    assert [(r["database"], r["_id"]) for r in stored] == [("production", "a1")]

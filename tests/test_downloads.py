"""Download jobs against reference SQL, plus throttle edge cases on small made-up entries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.throttle import throttle_dedup
from kpiforge.plans import downloads
from tests.compare import assert_matches_sql

CASES = [
    (downloads.tracked_download_entries, downloads.TRACKED_DOWNLOAD_ENTRIES_SQL),
    (downloads.throttle_dedup_job, downloads.THROTTLE_DEDUP_SQL),
    (downloads.daily_downloads, downloads.DAILY_DOWNLOADS_SQL),
    (downloads.monthly_download_totals, downloads.MONTHLY_DOWNLOAD_TOTALS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def _kept_seconds(spark, offsets, batch_rows=None):
    base = dt.datetime(2024, 1, 5, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(f"id{i:03d}", "u", base + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)]
    df = spark.createDataFrame(rows, "insertId string, url string, timestamp timestamp").withColumn(
        "day", F.to_date("timestamp")
    )
    if batch_rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        kept = throttle_dedup(df, ["url", "day"], "timestamp", "insertId", 60).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    return sorted((r["timestamp"].replace(tzinfo=None) - base.replace(tzinfo=None)).total_seconds() for r in kept)


def test_throttle_measures_from_last_kept_entry(spark):
    assert _kept_seconds(spark, [0, 40, 80, 120, 160]) == [0, 80, 160]


def test_throttle_needs_more_than_the_gap(spark):
    assert _kept_seconds(spark, [0, 60, 60.000001]) == [0, 60.000001]


def test_throttle_state_crosses_arrow_batches(spark):
    offsets = [i * 7 for i in range(200)]
    expected, last = [], None
    for s in offsets:
        if last is None or s > last + 60:
            expected.append(s)
            last = s
    assert _kept_seconds(spark, offsets, batch_rows=3) == expected


def test_throttle_restarts_each_day(spark):
    base = dt.datetime(2024, 1, 5, 23, 59, 50, tzinfo=dt.timezone.utc)
    rows = [("a", "u", base), ("b", "u", base + dt.timedelta(seconds=20))]
    df = spark.createDataFrame(rows, "insertId string, url string, timestamp timestamp").withColumn(
        "day", F.to_date("timestamp")
    )
    assert throttle_dedup(df, ["url", "day"], "timestamp", "insertId", 60).count() == 2

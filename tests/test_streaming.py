"""Incremental jobs equal their batch twins for any batches, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import downloads, events
from kpiforge.session import new_work_dir
from kpiforge.sources.documents import flatten_documents
from kpiforge.sources.event_log import latest_versions, staged_log
from kpiforge.streaming import contributions, daily_metrics, ingest, throttle
from tests.test_activity import LOG, small_log

UTC = dt.timezone.utc


def arrive(rows, folder, pieces):
    """Adds rows to a folder of arriving files, a file each time."""
    for piece in pieces:
        rows.where(F.col("piece").isin(piece)).drop("piece").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_newer_versions_replace_what_older_ones_added(spark, files_per_batch):
    log = small_log(spark)
    order = F.monotonically_increasing_id() % 4
    rows = log.withColumn("piece", order.cast("int"))
    work = new_work_dir(spark, "stream-test")
    for wave in ([[0], [1]], [[2], [3]], [[0]]):  # a restart, then a file that comes again
        arrive(rows, f"{work}/source", wave)
        daily_metrics.run_active_users_stream(spark, f"{work}/source", f"{work}/users", f"{work}/users-checkpoint", files_per_batch)
        daily_metrics.run_daily_metrics_stream(
            spark, f"{work}/source", f"{work}/metrics", f"{work}/metrics-checkpoint", files_per_batch=files_per_batch
        )
    users = daily_metrics.read_active_users(spark, f"{work}/users")
    assert sorted(users.collect()) == sorted(events.daily_metrics(staged_log(log), [events.ACTIVE_USERS]).collect())
    loaded = log.unionByName(rows.where("piece = 0").drop("piece"))
    expected = {row.day: row.new_users for row in events.daily_metrics(staged_log(loaded), [events.NEW_USERS]).collect()}
    found = daily_metrics.read_daily_metrics(spark, f"{work}/metrics").collect()
    assert {row.day: row.new_users for row in found if row.new_users} == expected


def test_large_batches_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(contributions, "TASK_ROWS", 2)
    log, work = small_log(spark), new_work_dir(spark, "stream-test")
    log.write.parquet(f"{work}/source")
    daily_metrics.run_active_users_stream(spark, f"{work}/source", f"{work}/users", f"{work}/checkpoint")
    assert len(spark.read.parquet(f"{work}/users/documents").inputFiles()) > 2
    users = daily_metrics.read_active_users(spark, f"{work}/users")
    assert sorted(users.collect()) == sorted(events.daily_metrics(staged_log(log), [events.ACTIVE_USERS]).collect())


def test_late_rows_are_dropped_only_beyond_the_lateness(spark):
    row = lambda document, day: (document, dt.datetime(2024, 3, 1, tzinfo=UTC), day.strftime(f"%a %b {day.day} 10:00:00 UTC %Y"), "/user/create", "create_user_detail", "u", "{}")
    days = [dt.date(2024, 2, 28), dt.date(2024, 2, 10), dt.date(2024, 2, 1)]
    rows = spark.createDataFrame([(*row(f"d{n}", day), n) for n, day in enumerate(days)], f"{LOG}, piece int")
    work = new_work_dir(spark, "stream-test")
    arrive(rows, f"{work}/source", [[0], [1], [2]])
    daily_metrics.run_daily_metrics_stream(spark, f"{work}/source", f"{work}/target", f"{work}/checkpoint", files_per_batch=1)
    assert sorted(row.day for row in daily_metrics.read_daily_metrics(spark, f"{work}/target").collect()) == sorted(days[:2])


def test_throttle_decides_days_again_for_very_late_entries(spark):
    pick = random.Random(5)
    start = dt.datetime(2024, 1, 5, 20, tzinfo=UTC)
    url = "https://cdn.playfield.test/Launcher.exe"
    times = sorted(start + dt.timedelta(seconds=pick.randint(0, 40_000)) for _ in range(300))
    entry = lambda n, time: (f"i{n:03}", time, ("http_load_balancer",), ("GET", url, 200, 1, "ip", "agent"), "INFO", n % 10 if n % 7 == 0 else n // 30)
    rows = spark.createDataFrame([entry(n, time) for n, time in enumerate(times)], f"{throttle.ACCESS_LOG_SCHEMA}, piece int")
    work = new_work_dir(spark, "stream-test")
    lateness = dt.timedelta(minutes=30)
    expected = sorted(downloads.throttled(downloads.tracked_entries(rows)).collect())
    for wave in ([[3], [1]], [[0], [2, 4, 5]], [[6, 7, 8, 9]]):
        arrive(rows, f"{work}/source", wave)
        throttle.run_throttle_stream(spark, f"{work}/source", f"{work}/target", f"{work}/checkpoint", lateness, files_per_batch=1)
    assert sorted(throttle.read_kept(spark, f"{work}/target", ended=True, lateness=lateness).collect()) == expected
    waiting = max(times) - lateness
    assert max(row.timestamp.replace(tzinfo=UTC) for row in throttle.read_kept(spark, f"{work}/target").collect()) < waiting


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_ingest_writes_only_what_a_batch_adds(spark, files_per_batch):
    stamp = lambda day: dt.datetime(2024, 3, day, tzinfo=UTC)
    base = spark.createDataFrame(
        [("a", stamp(1), "old"), ("a", stamp(2), "new"), ("a", stamp(2), "new"), ("a", None, "unstamped"), ("b", stamp(1), "b"), ("c", stamp(30), "late"), ("d", stamp(9), "tied"), (None, stamp(1), "no id")],
        "_id string, timestamp timestamp, contents string",
    ).select("_id", "timestamp", *[F.lit(None).cast("string").alias(name) for name in ("time", "reason", "collectionName", "nid")], "contents")
    documents = [(0, "b"), (0, "c"), (1, "d"), (1, "e"), (2, "e"), (2, None)]
    docs = spark.createDataFrame([("db", f'{{"_id":"{name}","contents":{{}}}}' if name else "{", piece) for piece, name in documents], "database string, doc string, piece int")
    work = new_work_dir(spark, "stream-test")
    for wave in ([[0], [1]], [[2]]):
        arrive(docs, f"{work}/source", wave)
        ingest.run_ingest_stream(spark, f"{work}/source", base, f"{work}/target", f"{work}/checkpoint", stamp(9), files_per_batch)
    rows, rejects = flatten_documents(docs, stamp(9))
    expected = latest_versions(base.unionByName(rows.drop("database")))
    found = ingest.read_latest(spark, f"{work}/target")
    assert found.count() == expected.count() == 10
    assert found.exceptAll(expected).isEmpty()
    assert spark.read.parquet(f"{work}/target/rejects").count() == rejects.count() == 1
    assert spark.read.parquet(f"{work}/target/rows").where("batch >= 0").count() == rows.count()

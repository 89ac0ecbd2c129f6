"""Physical-plan checks: pushdown, pruning, and no row-at-a-time Python in batch jobs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import accounts, downloads, events, feeds, market, reports, retention, visitors
from kpiforge.sources.event_log import read_staged_log, stage_event_log, write_staged_log
from kpiforge.sources.tables import read_table


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    events.daily_active_users,
    events.event_item_rarity_report,
    retention.retention_counts,
    visitors.country_visitor_report,
    market.high_price_carried,
    feeds.asset_feed_report,
    accounts.wallet_signups,
    reports.daily_kpi_report,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_use_no_row_at_a_time_python(spark, sf_dir, job):
    plan = executed_plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _full_plan(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_selectors_reach_the_scan(spark, sf_dir):
    plan = _full_plan(spark, events.daily_active_users(spark, sf_dir))
    assert "EqualTo(reason,/login)" in plan and "EqualTo(collectionName,login)" in plan


def test_unused_columns_are_not_read(spark, sf_dir):
    plan = _full_plan(spark, downloads.tracked_download_entries(spark, sf_dir))
    assert "severity" not in plan
    plan = _full_plan(spark, accounts.wallet_signups(spark, sf_dir))
    assert "nickname" not in plan


def test_day_filters_prune_the_staged_log(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="staged-")
    staged, rejects = stage_event_log(read_table(spark, odd_dir, "game_events"))
    write_staged_log(staged, rejects, path)
    window = read_staged_log(spark, path).filter(F.col("day").between(F.lit(dt.date(2024, 2, 29)), F.lit(dt.date(2024, 3, 15))))
    report = events.activity_report(window, dt.date(2024, 3, 15))
    plan = executed_plan(report)
    assert "PartitionFilters: [isnotnull(day" in plan
    expected = {r["day"]: r.asDict() for r in events.daily_event_metrics_report(spark, odd_dir).collect()}
    assert {r["day"]: r.asDict() for r in report.collect()} == expected


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    from kpiforge.plans import retention

    jobs = [events.daily_active_users, accounts.wallet_signups, visitors.daily_new_visitors, feeds.feed_rows, retention.retention_counts]

    def rows(job):
        df = job(spark, odd_dir)
        columns = [c for c, kind in df.dtypes if kind != "timestamp"]
        return sorted(map(repr, df.select(*columns).collect()))

    in_utc = [rows(job) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert [rows(job) for job in jobs] == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

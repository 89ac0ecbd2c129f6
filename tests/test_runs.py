"""End-to-end runs, sales valued at their moment, and the monthly lifecycle of players."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from kpiforge.plans import events, loading, market, publishing, retention
from kpiforge.session import new_work_dir
from kpiforge.sinks.report_csv import report_read
from kpiforge.sources.event_log import staged_log
from tests.compare import assert_matches_sql
from tests.test_activity import small_log

CASES = [
    (market.asset_sales_value, market.ASSET_SALES_VALUE_SQL),
    (retention.player_lifecycle_report, retention.PLAYER_LIFECYCLE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def test_nightly_load_restates_only_the_days_it_changes(spark):
    log = small_log(spark)
    # Made-up exported documents: one moves a login to another day, one is broken.
    moved = {"_id": "b", "time": "Mon Jan 8 10:00:00 UTC 2024", "reason": "/login", "collectionName": "login", "nid": "u2", "contents": {}}
    docs = spark.createDataFrame([("production", json.dumps(moved)), ("production", "{")], "database string, doc string")
    before = {row.day: row for row in events.daily_metrics(staged_log(log), events.DAILY_ACTIVITY).collect()}
    target = new_work_dir(spark, "nightly-test")
    report, changes = loading.nightly_load(spark, log, docs, target)
    day = lambda number: dt.date(2024, 1, number)
    assert sorted(map(tuple, changes.collect())) == [(day(5), "active_users", 2, 1), (day(8), "active_users", 2, 3)]
    restated = {row.day: row for row in report.collect()}
    assert restated[day(5)].active_users == 1 and restated[day(8)].active_users == 3
    assert all(restated[d] == before[d] for d in before if d not in (day(5), day(8)))
    assert spark.read.parquet(f"{target}/rejects").count() == 1
    _, again = loading.nightly_load(spark, spark.read.parquet(f"{target}/log"), docs, new_work_dir(spark, "nightly-test"))
    assert again.count() == 0 or {row.metric for row in again.collect()} == {"active_users"}


def test_month_end_run_writes_only_cells_that_exist(spark, odd_dir):
    as_of = dt.date(2024, 1, 15)
    cells = {name: rows.collect() for name, rows in publishing.month_end_cells(spark, odd_dir, as_of).items()}
    schema = "metric string, period_start date, value bigint, note string"
    existing = {name: spark.createDataFrame([(r.metric, r.period_start, 7, "n") for r in rows[1:]] + [("other", as_of, 7, "n")], schema) for name, rows in cells.items()}
    updated, written, skipped = publishing.month_end_run(spark, odd_dir, as_of, existing)
    assert written.count() == sum(len(rows) - 1 for rows in cells.values()) and skipped.count() == len(cells)
    for name, rows in cells.items():
        found = {(r.metric, r.period_start): (r.value, r.note) for r in updated[name].collect()}
        assert found.pop(("other", as_of)) == (7, "n")
        assert found == {(r.metric, r.period_start): (r.value, "n") for r in rows[1:]}


def test_exported_metrics_are_replaced_and_read_back(spark, odd_dir):
    figures = events.daily_event_metrics_report(spark, odd_dir).persist()
    folder = new_work_dir(spark, "export-test")
    for _ in range(2):
        path = publishing.export_activity(spark, figures, folder)
    values = {(row.day, row.metric): row.value for row in report_read(spark, path).collect()}
    labels = dict(publishing.ACTIVITY_LAYOUT)
    assert values == {(row.day, labels[name]): row[name] for row in figures.collect() for name in events.ACTIVITY_COLUMNS}
    lines = {row.line_no: row.line for row in publishing.activity_file_lines(spark, odd_dir).collect()}
    assert lines[1] == "Date,New Users,Active Users,Arena Finishes,Arena Rewards,Ticket Consumption,Grade Ups"
    first = min(figures.collect(), key=lambda row: row.day)
    assert lines[2] == ",".join(map(str, first)) and len(lines) == figures.count() + 1

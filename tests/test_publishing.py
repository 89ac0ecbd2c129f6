"""Figures written into existing reports: only their cells change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.merge import report_upsert, update_cells
from kpiforge.plans.publishing import EARLY_METRICS, PUBLICATIONS, PublicationDay, publish


@pytest.mark.parametrize("name", [name for name in PUBLICATIONS if name != "half_month_quests"])
def test_a_job_updates_its_cells_and_no_others(spark, odd_dir, name):
    publication = PUBLICATIONS[name]
    month = {"as_of": dt.date(2024, 1, 15)} if name in ("weekly_quests", "pack_feeds") else {}  # one that has rows
    keys, columns = list(publication.keys), list(publication.columns)
    figures = publication.job(spark, odd_dir, **month).select(*keys, *columns).persist()
    values = {tuple(row[key] for key in keys): tuple(row[column] for column in columns) for row in figures.collect()}
    missing, unknown = min(values, key=repr), tuple(dt.date(1999, 1, 1) if isinstance(v, dt.date) else "unknown" for v in min(values, key=repr))
    is_missing = " AND ".join(f"{key} <=> {'DATE ' if isinstance(v, dt.date) else ''}'{v}'" for key, v in zip(keys, missing))
    old = figures.select(*keys, *[F.lit(7).cast(figures.schema[column].dataType).alias(column) for column in columns], F.lit("note").alias("note"))
    extra = spark.createDataFrame([unknown], ", ".join(f"{key} {figures.schema[key].dataType.simpleString()}" for key in keys))
    report = old.where(f"NOT ({is_missing})").unionByName(extra.withColumn("note", F.lit("old")), allowMissingColumns=True)

    found = {tuple(row[key] for key in keys): row for row in publish(spark, odd_dir, name, report, **month).collect()}
    appends = publication.merge is report_upsert
    assert found.pop(unknown).note == "old"
    assert (missing in found) == appends
    for key, row in found.items():
        written = values[key]
        if appends:  # a NULL writes nothing
            written = tuple(7 if v is None and key != missing else v for v in written)
        if name == "pack_feeds":
            written = tuple(v if v is None else int(v) for v in written)
        assert tuple(row[column] for column in columns) == written
        assert row.note == (None if key == missing else "note")


def test_half_months_are_found_by_their_labels(spark, odd_dir):
    figures = PUBLICATIONS["half_month_quests"].job(spark, odd_dir).where("month = DATE '2024-01-01'").collect()
    report = spark.createDataFrame(
        [(" 2024_january", "first half ", 1), ("2024_January", "second half", 1), ("2031_January", "first half", 1)],
        "month string, period string, completions bigint",
    )
    found = {(row.month, row.period): row.completions for row in publish(spark, odd_dir, "half_month_quests", report).collect()}
    halves = {row.half: row.completions for row in figures}
    assert found == {(" 2024_january", "first half "): halves[1], ("2024_January", "second half"): halves[2], ("2031_January", "first half"): 1}


def test_single_cells_open_new_days_only_where_allowed(spark):
    day = lambda number: dt.date(2024, 3, number)
    report = spark.createDataFrame([(day(12), 1, 1.5), (day(13), None, 2.5)], "day date, logins bigint, open_price double")
    cells = [(day(13), "logins", 4.0), (day(13), "open_price", None), (day(14), "open_price", 3.5), (day(14), "logins", 9.0), (day(15), "logins", 9.0)]
    updated, written = update_cells(report, spark.createDataFrame(cells, "day date, metric string, value double"), "day", ["open_price"])
    assert sorted(map(tuple, updated.collect())) == [(day(12), 1, 1.5), (day(13), 4, 2.5), (day(14), None, 3.5)]
    assert sorted(map(tuple, written.collect())) == [(day(13), "logins", 4.0), (day(14), "open_price", 3.5)]


def test_publication_days_follow_the_time_zone():
    now = dt.datetime(2024, 3, 14, 16, tzinfo=dt.timezone.utc)  # already the 15th in Korea
    assert PublicationDay().on(now) == dt.date(2024, 3, 13)
    assert {name: day.on(now) for name, day in EARLY_METRICS.items()} == {"open_price": dt.date(2024, 3, 14), "new_visitors": dt.date(2024, 3, 14)}

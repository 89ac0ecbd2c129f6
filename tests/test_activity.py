"""Stickiness, onboarding funnel, metric drift and country reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import activity, events
from kpiforge.sources.event_log import staged_log
UTC = dt.timezone.utc


def test_users_count_once_per_window_and_gaps_take_up_their_days(spark):
    day = lambda number: dt.date(2024, 1, number)
    logins = [(day(1), "u1"), (day(8), "u1"), (day(8), "u1"), (day(2), "u2"), (day(20), None)]
    found = activity.users_in_windows(spark.createDataFrame(logins, "day date, nid string"), activity.WINDOWS)
    assert sorted(map(tuple, found.collect())) == [(day(1), 1, 1, 1), (day(2), 1, 2, 2), (day(8), 1, 2, 2), (day(20), 0, 0, 2)]


def test_funnel_follows_the_order_of_events(spark):
    at = lambda hour: dt.datetime(2024, 1, 5, hour, tzinfo=UTC)
    accounts = spark.createDataFrame([(u, at(1)) for u in ("early buyer", "all", "none")], "nid string, created_at timestamp")
    steps = [("early buyer", 2, "buy"), ("early buyer", 3, "login"), ("early buyer", 4, "match"), ("none", 0, "login")]
    steps += [("all", hour, kind) for hour, kind in ((2, "login"), (2, "match"), (3, "match"), (1, "buy"), (2, "buy"), (2, "buy"))]
    rows = spark.createDataFrame([(u, at(hour), kind) for u, hour, kind in steps], "nid string, ts timestamp, stage string")
    found = activity.follow_accounts(accounts, rows, ["login", "match", "buy"])
    reached = {row.nid: [row[stage] is not None for stage in ("login", "match", "buy")] for row in found.collect()}
    assert reached == {"early buyer": [True, True, False], "all": [True, True, True], "none": [False, False, False]}


# A made-up log: logins and sign-ups of four days, loaded on time, late, or again with other content.
LOG = "_id string, timestamp timestamp, time string, reason string, collectionName string, nid string, contents string"


def small_log(spark):
    rows = []

    def add(document: str, loaded: str | None, day: int, user: str, kind: tuple[str, str] = ("/login", "login")) -> None:
        stamp = dt.datetime.fromisoformat(f"2024-01-{loaded}").replace(tzinfo=UTC) if loaded else None
        time = dt.datetime(2024, 1, day, 12).strftime(f"%a %b {day} %H:%M:%S UTC %Y")
        rows.append((document, stamp, time, *kind, user, "{}"))

    add("a", "05T20:00:00", 5, "u1")
    add("a", "07T20:00:00", 6, "u1")  # moved to the next day
    add("b", "06T01:00:00", 5, "u2")  # loaded at the last moment
    add("c", "06T01:00:01", 5, "u3")  # loaded too late
    add("d", "06T00:00:00", 5, "u4")
    add("d", "06T00:30:00", 5, "u4", ("/user/create", "create_user_detail"))  # another kind, still in time
    add("e", None, 7, "u5")
    add("f", "08T20:00:00", 8, "u6")
    add("f", "08T20:00:00", 8, "u7")  # two rows of one version
    return spark.createDataFrame(rows, LOG)


def test_drift_equals_the_metrics_of_what_was_loaded_each_day(spark):
    log = small_log(spark)
    found = {(row.day, row.metric): (row.published, row.restated, row.missed) for row in activity.drift(log).collect()}
    metrics = lambda rows: {row.day: row for row in events.daily_metrics(staged_log(rows), events.DAILY_ACTIVITY).collect()}
    restated, expected = metrics(log), {}
    for day in (dt.date(2024, 1, d) for d in range(5, 9)):
        published_at = dt.datetime(day.year, day.month, day.day + 1, 1, tzinfo=UTC)
        published = metrics(log.where(F.col("timestamp").isNull() | (F.col("timestamp") <= F.lit(published_at)))).get(day)
        for metric in events.ACTIVITY_COLUMNS:
            sides = [(row[metric] if row else None) or 0 for row in (published, restated.get(day))]
            expected[day, metric] = (*sides, sides[1] - sides[0])
    assert found == expected
    assert found[dt.date(2024, 1, 5), "active_users"] == (2, 2, 0) and found[dt.date(2024, 1, 6), "active_users"] == (0, 1, 1)

"""Operator edge cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kpiforge.functions.json import json_integer, json_integer_list
from kpiforge.functions.times import local_day, parse_event_time, utc_day
from kpiforge.operators.dedup import dedup_latest, pick_one
from kpiforge.operators.merge import report_update, report_update_block, report_update_composite, report_upsert
from kpiforge.operators.periods import window_month_to_date, window_previous_month
from kpiforge.operators.series import carry_forward
from kpiforge.plans import accounts, feeds, retention, visitors

D = dt.date
UTC = dt.timezone.utc


def test_dedup_keeps_ties_and_null_versions(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("a", None, "z"), ("b", None, "w"), (None, 5, "n")]
    df = spark.createDataFrame(rows, "k string, v int, p string")
    kept = sorted(((r["k"], r["v"], r["p"]) for r in dedup_latest(df, ["k"], "v").collect()), key=repr)
    assert kept == sorted([("a", 2, "y"), ("a", 2, "y"), ("a", None, "z"), ("b", None, "w"), (None, 5, "n")], key=repr)


def test_dedup_is_idempotent_and_ignores_partitioning(spark):
    rows = [(f"k{i % 7}", i % 5, str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int, p string")
    once = dedup_latest(df, ["k"], "v")
    twice = dedup_latest(once, ["k"], "v")
    shuffled = dedup_latest(df.repartition(13), ["k"], "v")
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_event_time_forms(spark):
    df = spark.createDataFrame(
        [("Fri Jan 5 03:04:05 UTC 2024",), ("Fri Jan 05 03:04:05 UTC 2024",), ("2024-01-05T03:04:05Z",), (None,), ("Xyz Jan 5 03:04:05 UTC 2024",)], "t string"
    )
    got = [r["ts"] for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
    expected = dt.datetime(2024, 1, 5, 3, 4, 5)
    assert got[:2] == [expected, expected] and got[2:] == [None, None, None]


def test_days_do_not_depend_on_session_zone(spark):
    ts = dt.datetime(2024, 1, 9, 16, 0, tzinfo=UTC)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = spark.createDataFrame([(ts,)], "ts timestamp").select(
            utc_day(F.col("ts")).alias("u"), local_day(F.col("ts"), "Asia/Seoul").alias("k")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r["u"], r["k"]) == (D(2024, 1, 9), D(2024, 1, 10))


def test_json_integer_leaves(spark):
    payloads = ['{"q":3}', '{"q":"3"}', "{}", '{"q":{"value":3}}', '{"q":null}', '{"q":2.5}', "not json"]
    df = spark.createDataFrame([(p,) for p in payloads], "c string")
    got = [r["q"] for r in df.select(json_integer(F.col("c"), "$.q").alias("q")).collect()]
    assert got == [3, 3, None, None, None, None, None]


def test_json_integer_list(spark):
    payloads = ['{"a":[{"id":1},{"id":"2"},{"x":1}]}', '{"a":[]}', "{}", '{"a":5}']
    df = spark.createDataFrame([(p,) for p in payloads], "c string")
    got = [r["ids"] for r in df.select(json_integer_list(F.col("c"), "$.a", "id").alias("ids")).collect()]
    assert got == [[1, 2, None], [], [], []]


def test_month_to_date_window_in_a_leap_year(spark):
    days = spark.createDataFrame([(D(2024, 2, 28),), (D(2024, 2, 29),), (D(2024, 3, 1),), (D(2024, 3, 2),)], "day date")
    got = [r["day"] for r in window_month_to_date(days, D(2024, 3, 1)).orderBy("day").collect()]
    assert got == [D(2024, 2, 29), D(2024, 3, 1)]


def test_previous_month_respects_the_year(spark):
    days = spark.createDataFrame([(D(2023, 2, 5),), (D(2024, 2, 5),)], "day date")
    assert [r["day"] for r in window_previous_month(days, D(2024, 3, 1)).collect()] == [D(2024, 2, 5)]
    assert window_previous_month(days, D(2024, 3, 1), match_year=False).count() == 2


def test_carry_forward_within_runs_of_days(spark):
    rows = [(D(2024, 1, d), v) for d, v in [(1, None), (2, 5.0), (3, None), (4, 0.0), (5, None)]]
    df = spark.createDataFrame([("a", d, v) for d, v in rows], "k string, day date, p double")
    got = [r["p"] for r in carry_forward(df, ["k"], "day", ["p"]).orderBy("day").collect()]
    assert got == [None, 5.0, 5.0, 0.0, 0.0]
    gap = spark.createDataFrame([("a", D(2024, 1, 1), 5.0), ("a", D(2024, 1, 3), None)], "k string, day date, p double")
    assert [r["p"] for r in carry_forward(gap, ["k"], "day", ["p"]).orderBy("day").collect()] == [5.0, None]
    bridged = carry_forward(gap, ["k"], "day", ["p"], bridge_gaps=True).orderBy("day")
    assert [r["p"] for r in bridged.collect()] == [5.0, 5.0]


def test_update_and_upsert(spark):
    report = spark.createDataFrame([(D(2024, 1, 1), 7, 1), (D(2024, 1, 2), 8, 2)], "day date, a bigint, b bigint")
    updates = spark.createDataFrame([(D(2024, 1, 2), None), (D(2024, 1, 3), 4)], "day date, a bigint")
    updated = {r["day"]: (r["a"], r["b"]) for r in report_update(report, updates, ["day"], ["a"]).collect()}
    assert updated == {D(2024, 1, 1): (7, 1), D(2024, 1, 2): (None, 2)}
    upserted = {r["day"]: (r["a"], r["b"]) for r in report_upsert(report, updates, ["day"], ["a"]).collect()}
    assert upserted == {D(2024, 1, 1): (7, 1), D(2024, 1, 2): (8, 2), D(2024, 1, 3): (4, None)}


def test_block_update_truncates_and_clears(spark):
    report = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7)], "k int, q bigint")
    updates = spark.createDataFrame([(1, 2.7), (2, -2.7), (3, None), (9, 1.0)], "k int, q double")
    got = {r["k"]: r["q"] for r in report_update_block(report, updates, ["k"], ["q"]).collect()}
    assert got == {1: 2, 2: -2, 3: None, 4: 7}


def test_composite_update_ignores_case_and_spaces(spark):
    report = spark.createDataFrame([(" FEBRUARY 2024 ", " 1-15 ", None), (" MARCH 2024 ", " 1-15 ", None)], "m string, p string, c bigint")
    updates = spark.createDataFrame([("february 2024", "1-15", 9)], "m string, p string, c bigint")
    got = {(r["m"], r["p"]): r["c"] for r in report_update_composite(report, updates, "m", "p", ["c"]).collect()}
    assert got == {(" FEBRUARY 2024 ", " 1-15 "): 9, (" MARCH 2024 ", " 1-15 "): None}


def test_pick_one_first_and_last(spark):
    df = spark.createDataFrame([("q", 1, 3, "late"), ("q", 1, 1, "early"), ("q", 1, 2, "mid")], "k string, d int, o int, v string")
    assert pick_one(df, ["k", "d"], ["o"], "first").first()["v"] == "early"
    assert pick_one(df, ["k", "d"], ["o"], "last").first()["v"] == "late"


def test_wallet_counts_ignore_case_and_trailing_spaces(spark):
    at = dt.datetime(2024, 2, 3, 5, tzinfo=UTC)
    users = spark.createDataFrame([("meta", at), ("META", at), ("meta ", at), (" face", at), ("face", at), ("x", at), (None, at)], "wallet string, created_at timestamp")
    r = accounts.wallet_counts(users).first()
    assert (r["meta"], r["face"], r["total"]) == (3, 1, 4)


def test_rank_counts_skip_unknown_tiers(spark):
    ranks = spark.createDataFrame([(t, 1) for t in [0, 1, 5, 5, 6, None]], "tier int, badge int")
    r = accounts.rank_counts(ranks, D(2024, 4, 1)).first()
    assert (r["iron"], r["bronze"], r["platinum"], r["red"], r["titanium"]) == (1, 0, 2, 6, 0)


def test_retention_counts_and_matrix(spark):
    def at(day):
        return dt.datetime(2024, 1, day, 12, tzinfo=UTC)

    logins = spark.createDataFrame(
        [("u1", D(2024, 1, 1)), ("u1", D(2024, 1, 2)), ("u1", D(2024, 1, 2)), ("u1", D(2024, 1, 4)), ("u2", D(2024, 1, 1)), ("u3", D(2024, 1, 2))],
        "user string, day date",
    )
    counts = {(r["cohort"], r["offset"]): r["users"] for r in retention.cohort_counts(logins).collect()}
    assert counts == {(D(2024, 1, 1), 0): 2, (D(2024, 1, 1), 1): 1, (D(2024, 1, 1), 3): 1, (D(2024, 1, 2), 0): 1}
    m = {r["cohort"]: r for r in retention.matrix(retention.cohort_counts(logins), horizon=3).collect()}
    assert (m[D(2024, 1, 1)]["d1"], m[D(2024, 1, 1)]["d2"], m[D(2024, 1, 1)]["d3"]) == (1, None, 1)
    assert (m[D(2024, 1, 2)]["d1"], m[D(2024, 1, 2)]["cohort_size"]) == (None, 1)
    assert at(1).day == 1


def test_login_cutoff_applies_before_first_seen(spark):
    rows = [("login_user", "u1", dt.datetime(2023, 5, 1, tzinfo=UTC)), ("LOGIN_USER ", "u1", dt.datetime(2023, 6, 1, tzinfo=UTC)), ("login_user", None, dt.datetime(2023, 6, 2, tzinfo=UTC))]
    log = spark.createDataFrame(rows, "type string, param2 string, created_at timestamp")
    cohorts = [(r["user"], r["cohort"]) for r in retention.first_seen_days(retention.logins(log)).collect()]
    assert cohorts == [("u1", D(2023, 6, 1))]


def test_first_visit_ties_break_by_visit_id(spark):
    t = dt.datetime(2024, 1, 9, 16, tzinfo=UTC)
    visits = spark.createDataFrame([(2, 1, t, "B"), (1, 1, t, None), (1, 1, t, None), (3, 1, t + dt.timedelta(days=1), "C")], "visit_id bigint, visitor_id bigint, ts timestamp, country string")
    r = visitors.first_visits(visits).first()
    assert (r["first_visit_id"], r["country"], r["visits"], r["day"]) == (1, None, 3, D(2024, 1, 10))


def test_half_month_bounds_and_sums(spark):
    days = []
    for month in (D(2023, 5, 1), D(2023, 6, 1), D(2024, 2, 1), D(2023, 2, 1)):
        d = month
        while d.month == month.month:
            days.append((d, 1))
            d += dt.timedelta(days=1)
    daily = spark.createDataFrame(days, "day date, completions bigint")
    got = {(r["month"], r["half"]): (r["first_day"].day, r["last_day"].day, r["completions"]) for r in feeds.half_month_totals(daily, D(2023, 2, 1), D(2024, 2, 1)).collect()}
    assert got[(D(2023, 5, 1), 1)] == (1, 15, 15) and got[(D(2023, 5, 1), 2)] == (16, 31, 16)
    assert got[(D(2023, 6, 1), 1)] == (1, 14, 14) and got[(D(2023, 6, 1), 2)] == (15, 30, 16)
    assert got[(D(2024, 2, 1), 1)] == (1, 15, 15) and got[(D(2024, 2, 1), 2)] == (16, 29, 14)
    assert got[(D(2023, 2, 1), 1)] == (1, 15, 15) and got[(D(2023, 2, 1), 2)] == (16, 28, 13)
    assert got[(D(2023, 7, 1), 1)] == (1, 15, 0)


def test_cumulative_difference_keeps_current_keys_and_negatives(spark):
    from kpiforge.operators.series import cumulative_difference

    current = spark.createDataFrame([("A", 10), ("B", 3)], "country string, visitors bigint")
    previous = spark.createDataFrame([("A", 12), ("C", 4)], "country string, visitors bigint")
    got = {r["country"]: r["visitors"] for r in cumulative_difference(current, previous, ["country"], "visitors").collect()}
    assert got == {"A": -2, "B": 3}


def test_dedup_latest_deals_a_busy_key_to_many_tasks(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") % 5 > 0, "busy").otherwise(F.col("id").cast("string")).alias("key"), F.col("id").alias("version"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = dedup_latest(rows, ["key"], "version")
        assert plan.count() == 2_001
        joined = plan._jdf.queryExecution().executedPlan().toString()
        per_task = rows.repartition("key", "version").where("key = 'busy'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [key" in joined and joined.count("hashpartitioning(key#") >= 2
    assert "version#" in joined.split("hashpartitioning(")[1].split(")")[0]
    assert len(per_task) == 8 and max(row["count"] for row in per_task) < 2_000


def test_merges_are_idempotent_and_keep_keys_unique(spark):
    report = spark.createDataFrame([(D(2024, 1, d), d, d * 10) for d in range(1, 6)], "day date, a bigint, b bigint")
    updates = spark.createDataFrame([(D(2024, 1, 2), 20), (D(2024, 1, 4), None), (D(2024, 1, 9), 90)], "day date, a bigint")
    for merge in (report_update, report_upsert):
        once = merge(report, updates, ["day"], ["a"])
        twice = merge(once, updates, ["day"], ["a"])
        assert sorted(once.collect()) == sorted(twice.collect())
        days = [r["day"] for r in once.collect()]
        assert len(days) == len(set(days))
    block_once = report_update_block(report, updates, ["day"], ["a"])
    assert sorted(report_update_block(block_once, updates, ["day"], ["a"]).collect()) == sorted(block_once.collect())

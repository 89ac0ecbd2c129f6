"""Property tests on random made-up inputs: operators against plain-Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kpiforge.operators.dedup import dedup_latest
from kpiforge.operators.throttle import throttle_dedup
from kpiforge.plans import feeds

BASE = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_throttle(entries, gap_us):
    kept = []
    groups = {}
    for e in entries:
        groups.setdefault((e[1], e[3]), []).append(e)
    for rows in groups.values():
        last = None
        for e in sorted(rows, key=lambda r: (r[2], r[0])):
            if last is None or e[2] > last + gap_us:
                kept.append(e[0])
                last = e[2]
    return sorted(kept)


entry_lists = st.lists(
    st.tuples(st.sampled_from(["u1", "u2"]), st.one_of(st.integers(0, 2 * 86_400_000_000), st.integers(0, 600).map(lambda s: s * 1_000_000))),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(entries=entry_lists, batch=st.sampled_from([1, 2, 7, 10_000]), segment=st.sampled_from([1, 2, 15]))
def test_throttle_equals_sequential_scan(spark, entries, batch, segment):
    rows = []
    for i, (url, offset) in enumerate(entries):
        ts = BASE + dt.timedelta(microseconds=offset)
        rows.append((f"id{i:04d}", url, ts, ts.date()))
    df = spark.createDataFrame(rows, "insertId string, url string, timestamp timestamp, day date")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = sorted(r["insertId"] for r in throttle_dedup(df, ["url", "day"], "timestamp", "insertId", 60, segment).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    brute = [(r[0], r[1], _micros(r[2]), r[3]) for r in rows]
    assert got == brute_throttle(brute, 60_000_000)


def _micros(ts: dt.datetime) -> int:
    delta = ts - BASE
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


versions = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5)),
    min_size=0,
    max_size=40,
)


@SETTINGS
@given(rows=versions, partitions=st.integers(1, 5))
def test_dedup_equals_plain_rule(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, v int, p int").repartition(partitions)
    got = sorted(((r["k"], r["v"], r["p"]) for r in dedup_latest(df, ["k"], "v").collect()), key=repr)
    newest = {}
    for k, v, _ in rows:
        if k is not None and v is not None:
            newest[k] = max(newest.get(k, v), v)
    expected = [r for r in rows if r[1] is None or r[0] is None or r[1] == newest[r[0]]]
    assert got == sorted(expected, key=repr)
    again = sorted(((r["k"], r["v"], r["p"]) for r in dedup_latest(dedup_latest(df, ["k"], "v"), ["k"], "v").collect()), key=repr)
    assert again == got


@SETTINGS
@given(days=st.lists(st.tuples(st.integers(0, 365), st.integers(0, 50)), min_size=0, max_size=30))
def test_half_months_add_up_to_months(spark, days):
    start = dt.date(2023, 4, 1)
    rows = {}
    for offset, n in days:
        rows[start + dt.timedelta(days=offset)] = n
    daily = spark.createDataFrame(sorted(rows.items()) or [(start, 0)], "day date, completions bigint")
    halves = feeds.half_month_totals(daily, dt.date(2023, 4, 1), dt.date(2024, 3, 31)).collect()
    per_month = {}
    for r in halves:
        per_month[r["month"]] = per_month.get(r["month"], 0) + r["completions"]
        assert r["first_day"] <= r["last_day"]
    expected = {}
    for day, n in (rows.items() if rows else [(start, 0)]):
        month = day.replace(day=1)
        expected[month] = expected.get(month, 0) + n
    for month, total in per_month.items():
        assert total == expected.get(month, 0)

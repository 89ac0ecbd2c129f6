"""Feed jobs against a plain-Python reading of the landed responses."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from kpiforge import presets
from kpiforge.plans import feeds

DATE_KEYS = presets.FEED_DATE_KEYS
COMPLETIONS = presets.QUEST_COMPLETIONS_KEY


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        try:
            return float(value.strip())
        except ValueError:
            return None
    return None


def _day(text):
    if not isinstance(text, str):
        return None
    head = text.split(" ", 1)[0]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d").date()
    except ValueError:
        return None


def brute_feed_rows(tables_dir):
    responses = pq.read_table(f"{tables_dir}/feed_responses.parquet").to_pylist()
    rows = []
    for r in responses:
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        result = body.get("result") if isinstance(body, dict) else None
        elements = result.get("rows") if isinstance(result, dict) else None
        if not isinstance(elements, list):
            continue
        for position, element in enumerate(elements):
            if not isinstance(element, dict):
                continue
            key = DATE_KEYS[0] if DATE_KEYS[0] in element else DATE_KEYS[1]
            day = _day(element.get(key))
            if day is None:
                continue
            measures = {k: _number(v) for k, v in element.items() if k != key}
            fetched = r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            rows.append((r["response_id"], r["query_name"], fetched, position, day, measures))
    return rows


def _spark_feed_rows(df):
    out = []
    for r in df.collect():
        out.append((r["response_id"], r["query_name"], r["fetched_at"], r["position"], r["day"], dict(r["measures"])))
    return out


def _same_measures(a: dict, b: dict) -> bool:
    if a.keys() != b.keys():
        return False
    for k in a:
        x, y = a[k], b[k]
        if x is None or y is None:
            if x is not y:
                return False
        elif not (math.isclose(x, y) or (math.isnan(x) and math.isnan(y))):
            return False
    return True


def _assert_same_feed_rows(actual, expected):
    def key(r):
        return (r[0], r[3])

    a, e = sorted(actual, key=key), sorted(expected, key=key)
    assert [key(r) for r in a] == [key(r) for r in e]
    for x, y in zip(a, e):
        assert x[:5] == y[:5], (x, y)
        assert _same_measures(x[5], y[5]), (x, y)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_feed_rows_match_plain_reading(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    _assert_same_feed_rows(_spark_feed_rows(feeds.feed_rows(spark, tables)), brute_feed_rows(tables))


def _pick(rows, keep):
    chosen = {}
    for r in rows:
        k = (r[1], r[4])
        order = (r[2], r[0], r[3])
        if k not in chosen or (order < chosen[k][0] if keep == "first" else order > chosen[k][0]):
            chosen[k] = (order, r)
    return {k: v[1] for k, v in chosen.items()}


@pytest.mark.parametrize("keep", ["first", "last"])
def test_one_row_per_day_picks_by_fetch_order(spark, odd_dir, keep):
    expected = _pick(brute_feed_rows(odd_dir), keep)
    got = feeds.feed_one_row_per_day(spark, odd_dir, keep).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r["query_name"], r["day"])]
        assert (r["response_id"], r["position"]) == (e[0], e[3])


def _completions(measures):
    v = measures.get(COMPLETIONS)
    return 0 if v is None else int(v)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quest_daily_global_pick(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    firsts = _pick([r for r in brute_feed_rows(tables) if r[1] in ("quest_daily", "quest_global")], "first")
    got = {r["day"]: (r["daily"], r["global"], r["completions"]) for r in feeds.quest_daily_global_pick(spark, tables).collect()}
    assert len(got) == 366
    for day, (d, g, c) in got.items():
        ed = _completions(firsts[("quest_daily", day)][5]) if ("quest_daily", day) in firsts else 0
        eg = _completions(firsts[("quest_global", day)][5]) if ("quest_global", day) in firsts else 0
        assert (d, g) == (ed, eg)
        assert c == (eg if eg > ed else ed if ed > 0 else 0)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quest_monthly_union_max(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    expected = {}
    for r in brute_feed_rows(tables):
        if r[1] in ("quest_daily", "quest_global") and r[4] < dt.date(2024, 3, 1):
            expected[r[4]] = max(expected.get(r[4], -(10**18)), _completions(r[5]))
    got = {r["day"]: r["completions"] for r in feeds.quest_monthly_union_max(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_half_month_totals_add_up(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    lasts = _pick([r for r in brute_feed_rows(tables) if r[1] == "quest_premium"], "last")
    per_day = {k[1]: _completions(v[5]) for k, v in lasts.items()}
    got = feeds.half_month_quest_totals(spark, tables).collect()
    assert len(got) == 24
    for r in got:
        expected = sum(v for d, v in per_day.items() if r["first_day"] <= d <= r["last_day"])
        assert r["completions"] == expected
        assert r["first_day"].month == r["month"].month == r["last_day"].month




@pytest.mark.parametrize("which", ["sf", "odd"])
def test_pack_feed_cells_truncate_and_keep_nulls(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    rows = [r for r in brute_feed_rows(tables) if r[1] in feeds.PACK_FEEDS and dt.date(2024, 2, 1) <= r[4] < dt.date(2024, 3, 1)]
    lasts = _pick(rows, "last")
    expected = {}
    for (name, day), r in lasts.items():
        for pack in feeds.PACK_FEEDS[name]:
            v = r[5].get(pack)
            expected[(name, day, pack)] = None if v is None else int(v)
    got = {(r["query_name"], r["day"], r["pack"]): r["quantity"] for r in feeds.pack_feed_monthly_report(spark, tables).collect()}
    assert got == expected


def _runs_carry(values_by_day):
    """Carry the last non-NULL price within runs of consecutive days."""
    out, last, previous_day = {}, None, None
    for day in sorted(values_by_day):
        if previous_day is None or day != previous_day + dt.timedelta(days=1):
            last = None
        value = values_by_day[day]
        if value is not None:
            last = value
        out[day] = last
        previous_day = day
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_asset_feed_report(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    firsts = _pick([r for r in brute_feed_rows(tables) if r[1] in presets.TRADED_ASSETS], "first")
    got = {(r["query_name"], r["day"]): r for r in feeds.asset_feed_report(spark, tables).collect()}
    assert set(got) == set(firsts)
    keys = {"minted": presets.MINTED_KEY, "quest_burned": presets.QUEST_BURNED_KEY, "dao_burned": presets.DAO_BURNED_KEY}
    for (name, day), row in got.items():
        measures = firsts[(name, day)][5]
        for column, key in keys.items():
            if name in presets.AGENT_ASSETS:
                expected = (int(measures[key]) if measures[key] is not None else None) if key in measures else 0
            else:
                expected = None
            assert row[column] == expected, (name, day, column)
    for name in presets.TRADED_ASSETS:
        prices = {day: firsts[(n, day)][5].get(presets.HIGH_PRICE_KEY) for (n, day) in firsts if n == name}
        carried = _runs_carry(prices)
        for day, value in carried.items():
            assert got[(name, day)]["high_price"] == value


def test_weekly_previous_month_and_quest_report(spark, odd_dir):
    as_of = dt.date(2024, 3, 15)
    rows = [r for r in brute_feed_rows(odd_dir) if r[1] == "quest_weekly" and dt.date(2024, 2, 1) <= r[4] < dt.date(2024, 3, 1)]
    expected = {day: _completions(r[5]) for (_, day), r in _pick(rows, "last").items()}
    got = {r["day"]: r["completions"] for r in feeds.quest_weekly_previous_month(spark, odd_dir, as_of).collect()}
    assert got == expected
    report = feeds.quest_report(spark, odd_dir, as_of).collect()
    weekly = {r["period_start"]: r["completions"] for r in report if r["report"] == "weekly"}
    assert weekly == expected
    union = {r["period_start"]: r["completions"] for r in report if r["report"] == "daily_global"}
    assert union == {r["day"]: r["completions"] for r in feeds.quest_monthly_union_max(spark, odd_dir, as_of).collect()}
    premium = sorted((r["period_start"], r["period_end"]) for r in report if r["report"] == "premium")
    assert premium == [(dt.date(2024, 2, 1), dt.date(2024, 2, 15)), (dt.date(2024, 2, 16), dt.date(2024, 2, 29))]

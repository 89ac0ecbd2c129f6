"""Wide reports: their laws and their agreement with the jobs they are built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.plans import accounts, events, feeds, market, reports


def test_approx_active_users_within_bounds(spark, sf_dir):
    exact = {r["day"]: r["active_users"] for r in events.daily_active_users(spark, sf_dir).collect()}
    approx = {r["day"]: r["active_users"] for r in events.approx_daily_active_users(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_derived_daily_columns(spark, odd_dir):
    rows = sorted(reports.derive_daily_columns(spark, odd_dir).collect(), key=lambda r: r["day"])
    assert len(rows) == 366
    running = {}
    previous = None
    for r in rows:
        year = r["day"].year
        running[year] = running.get(year, 0) + r["new_users"]
        assert r["new_users_to_date"] == running[year]
        if r["active_users"]:
            assert abs(r["finishes_per_active_user"] - r["arena_finishes"] / r["active_users"]) < 1e-12
        else:
            assert r["finishes_per_active_user"] is None
        if previous is not None:
            assert r["active_users_change"] == r["active_users"] - previous["active_users"]
        previous = r


def test_derived_monthly_columns(spark, odd_dir):
    rows = reports.derive_monthly_columns(spark, odd_dir).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r["month"], []).append(r)
    previous_total = None
    for month in sorted(by_month):
        days = sorted(by_month[month], key=lambda r: r["day"])
        total = days[-1]["new_users_month_to_date"]
        assert all(r["new_users_month_total"] == total for r in days)
        change = days[0]["new_users_month_change"]
        assert change == (None if previous_total is None else total - previous_total)
        previous_total = total


def test_pack_report_rows(spark, odd_dir):
    report = {r["day"]: r for r in reports.pack_report(spark, odd_dir).collect()}
    ranks = accounts.rank_distribution_report(spark, odd_dir).first()
    month_row = report[dt.date(2024, 4, 1)]
    for _, label in presets.BADGES + presets.TIERS:
        assert month_row[label] == ranks[label]
    assert all(report[d]["iron"] is None for d in report if d != dt.date(2024, 4, 1))
    contributions = {r["day"]: r for r in market.pack_contributions_by_day(spark, odd_dir).collect()}
    for day, row in report.items():
        for pack in presets.CONTRIBUTION_PACKS:
            assert row[pack] == (contributions[day][pack] if day in contributions else None)


def test_daily_kpi_report_has_every_day_and_metric(spark, odd_dir):
    report = reports.daily_kpi_report(spark, odd_dir)
    assert len(report.columns) == 68
    rows = report.collect()
    assert len(rows) == 366
    by_day = {r["day"]: r for r in rows}
    for job, columns in ((events.daily_event_metrics_report, events.ACTIVITY_COLUMNS), (events.event_item_rarity_report, events.ITEM_RARITY_COLUMNS)):
        for r in job(spark, odd_dir).collect():
            assert [by_day[r["day"]][column] for column in columns] == [r[column] for column in columns]
    prices = {r["day"]: r["open_price"] for r in market.daily_open_price(spark, odd_dir).where("asset = 'gem_token'").collect()}
    quests = {r["day"]: r["completions"] for r in feeds.quest_daily_global_pick(spark, odd_dir).collect()}
    assets = {(r["query_name"], r["day"]): r for r in feeds.asset_feed_report(spark, odd_dir).collect()}
    assert prices and assets and any(quests.values())
    for day, row in by_day.items():
        assert row["open_price"] == prices.get(day) and row["quest_completions"] == quests[day]
        for asset in presets.TRADED_ASSETS:
            for measure in ("high_price", *(reports.ASSET_FLOW_COLUMNS if asset in presets.AGENT_ASSETS else ())):
                landed = assets.get((asset, day))
                assert row[f"{asset}_{measure}"] == (landed[measure] if landed else None)
    assert report.filter(F.col("day").isNull()).count() == 0


def test_retention_matrix_matches_counts(spark, sf_dir):
    from kpiforge.plans import retention

    counts = {(r["cohort"], r["offset"]): r["users"] for r in retention.retention_counts(spark, sf_dir).collect()}
    rows = retention.retention_matrix(spark, sf_dir).collect()
    assert {r["cohort"] for r in rows} == {c for c, _ in counts}
    for r in rows:
        assert r["cohort_size"] == counts[(r["cohort"], 0)]
        for offset in range(1, 181):
            assert r[f"d{offset}"] == counts.get((r["cohort"], offset))
    recent = retention.retention_report(spark, sf_dir).collect()
    assert recent and all(r["cohort"] >= dt.date(2024, 1, 31) for r in recent)

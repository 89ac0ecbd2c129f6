"""Account, retention, visitor, price, transfer and quest jobs against their reference SQL."""

from __future__ import annotations

import pytest

from kpiforge.plans import accounts, market, reports, retention, visitors
from tests.compare import assert_matches_sql

CASES = [
    (accounts.wallet_signups, accounts.WALLET_SIGNUPS_SQL),
    (accounts.badge_distribution, accounts.BADGE_DISTRIBUTION_SQL),
    (accounts.tier_distribution, accounts.TIER_DISTRIBUTION_SQL),
    (accounts.rank_distribution_report, accounts.RANK_DISTRIBUTION_REPORT_SQL),
    (retention.first_seen, retention.FIRST_SEEN_SQL),
    (retention.active_days, retention.ACTIVE_DAYS_SQL),
    (retention.retention_counts, retention.RETENTION_COUNTS_SQL),
    (retention.retention_rates, retention.RETENTION_RATES_SQL),
    (visitors.visitor_first_visit, visitors.VISITOR_FIRST_VISIT_SQL),
    (visitors.daily_new_visitors, visitors.DAILY_NEW_VISITORS_SQL),
    (visitors.new_visitors_by_country, visitors.NEW_VISITORS_BY_COUNTRY_SQL),
    (visitors.country_visitor_report, visitors.COUNTRY_VISITOR_REPORT_SQL),
    (market.price_ticks, market.PRICE_TICKS_SQL),
    (market.daily_open_price, market.DAILY_OPEN_PRICE_SQL),
    (market.asset_daily_flows, market.ASSET_DAILY_FLOWS_SQL),
    (market.asset_daily_high_price, market.ASSET_DAILY_HIGH_PRICE_SQL),
    (market.high_price_carried, market.HIGH_PRICE_CARRIED_SQL),
    (market.pack_contributions_by_day, market.PACK_CONTRIBUTIONS_BY_DAY_SQL),
    (market.pack_airdrops_by_day, market.PACK_AIRDROPS_BY_DAY_SQL),
    (market.quest_completions, market.QUEST_COMPLETIONS_SQL),
    (reports.community_report, reports.COMMUNITY_REPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)

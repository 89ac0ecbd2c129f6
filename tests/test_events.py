"""Event-log KPI jobs against their reference SQL, on the scaled and the odd tables."""

from __future__ import annotations

import pytest

from kpiforge.plans import events
from tests.compare import assert_matches_sql

CASES = [
    (events.daily_new_users, events.DAILY_NEW_USERS_SQL),
    (events.daily_active_users, events.DAILY_ACTIVE_USERS_SQL),
    (events.daily_arena_finishes, events.DAILY_ARENA_FINISHES_SQL),
    (events.daily_reward_quantity, events.DAILY_REWARD_QUANTITY_SQL),
    (events.daily_ticket_consumption, events.DAILY_TICKET_CONSUMPTION_SQL),
    (events.daily_grade_ups, events.DAILY_GRADE_UPS_SQL),
    (events.item_sales_series, events.ITEM_SALES_SERIES_SQL),
    (events.item_sales_by_day, events.ITEM_SALES_BY_DAY_SQL),
    (events.pack_reveals_by_rarity, events.PACK_REVEALS_BY_RARITY_SQL),
    (events.breeding_by_rarity, events.BREEDING_BY_RARITY_SQL),
    (events.grade_up_consumption_by_rarity, events.GRADE_UP_CONSUMPTION_BY_RARITY_SQL),
    (events.level_up_consumption_by_rarity, events.LEVEL_UP_CONSUMPTION_BY_RARITY_SQL),
    (events.daily_event_metrics_report, events.DAILY_EVENT_METRICS_REPORT_SQL),
    (events.event_item_rarity_report, events.EVENT_ITEM_RARITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)

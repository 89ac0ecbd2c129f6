"""Wide, date-keyed reports built as single Spark plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.times import month_start
from kpiforge.operators.calendar import day_calendar, zero_fill
from kpiforge.operators.merge import report_upsert
from kpiforge.operators.series import previous_value, running_total
from kpiforge.plans import accounts, events, feeds, market, visitors
from kpiforge.session import checkpoint_root
from kpiforge.sources.event_log import with_event_time
from kpiforge.sources.tables import read_table

ASSET_FLOW_COLUMNS = ("minted", "quest_burned", "dao_burned")


def _asset_columns(asset_values: DataFrame) -> DataFrame:
    """Feed values of every asset query side by side, one row per day."""
    aggs = []
    for asset in presets.AGENT_ASSETS:
        for measure in ASSET_FLOW_COLUMNS:
            aggs.append(F.max(F.when(F.col("query_name") == asset, F.col(measure))).alias(f"{asset}_{measure}"))
    for asset in presets.TRADED_ASSETS:
        aggs.append(F.max(F.when(F.col("query_name") == asset, F.col("high_price"))).alias(f"{asset}_high_price"))
    return asset_values.groupBy("day").agg(*aggs)


def reported_days(days: DataFrame, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    """``start`` and ``end``, where they are not given the first and last ``day`` of the data; today if it has none."""
    if start and end:
        return start, end
    first, last = days.agg(F.min("day"), F.max("day")).first()
    start = start or first or end or dt.date.today()
    return start, end or max(start, last or start)


def event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_event_time(read_table(spark, tables_dir, "game_events").select("time")).select("day")


def daily_kpi_report(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    price_asset: str = "gem_token",
) -> DataFrame:
    """The whole daily KPI report: one row per day, 67 metrics.

    42 event-log metrics come from one scan and one aggregate of the staged log;
    23 asset metrics from the asset feeds (prices carried within runs of days); the
    opening price of ``price_asset``; and the reconciled daily/global quest count.
    Every source is reduced to one row per day before the joins on ``day``. Without a range,
    all days from the first to the last event are reported.
    """
    start, end = reported_days(event_days(spark, tables_dir), start, end)
    staged = events.staged_log(read_table(spark, tables_dir, "game_events"))
    event_kpis = events.all_event_kpis(staged, start, end)
    feed_rows = feeds.landed_feed_rows(spark, tables_dir)
    assets = _asset_columns(feeds.asset_feed_values(feeds.one_row_per_day(feed_rows.filter(F.col("query_name").isin(list(presets.TRADED_ASSETS))), "first")))
    opens = market.open_prices(market.price_points(read_table(spark, tables_dir, "price_feed")))
    price = opens.filter(F.col("asset") == F.lit(price_asset)).select("day", "open_price")
    quest_rows = feed_rows.filter(F.col("query_name").isin([presets.QUEST_DAILY, presets.QUEST_GLOBAL]))
    quests = feeds.pick_larger_source(feeds.one_row_per_day(quest_rows, "first"), start, end).select(
        "day", F.col("completions").alias("quest_completions")
    )
    return event_kpis.join(assets, "day", "left").join(price, "day", "left").join(quests, "day", "left")


def community_report(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = presets.YEAR_START,
    end: dt.date = presets.YEAR_END,
    report: DataFrame | None = None,
) -> DataFrame:
    """New web visitors and wallet sign-ups per day; every missing value is 0.

    With an existing ``report``, rows are upserted by day and new days appended.
    """
    new_visitors = visitors.new_visitor_counts(visitors.first_visits(read_table(spark, tables_dir, "web_visits")))
    wallets = accounts.wallet_counts(read_table(spark, tables_dir, "game_users"))
    joined = day_calendar(spark, start, end).join(new_visitors, "day", "left").join(wallets, "day", "left")
    columns = ["new_visitors", "meta", "face", "total"]
    filled = joined.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
    if report is None:
        return filled
    return report_upsert(report, filled, ["day"], columns)


def pack_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2024, 4, 1),
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Rank counts on the month-start row of ``as_of``'s month beside 21 daily pack quantities.

    Without a range, all days from the first to the last transfer of a pack are reported.
    """
    ranks = accounts.rank_counts(read_table(spark, tables_dir, "user_ranks"), as_of).withColumnRenamed("month", "day")
    transfers = market.unique_transfer_rows(spark, tables_dir, "contribution", "airdrop")
    contributions = market.pack_quantities(transfers, "contribution", presets.CONTRIBUTION_PACKS)
    airdrops = market.pack_quantities(transfers, "airdrop", presets.AIRDROP_PACKS)
    start, end = reported_days(transfers, start, end)
    last = max(end, as_of.replace(day=1))
    calendar = day_calendar(spark, start, last)
    return calendar.join(ranks, "day", "left").join(contributions, "day", "left").join(airdrops, "day", "left")


def _activity_by_day(spark: SparkSession, tables_dir: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    start, end = reported_days(event_days(spark, tables_dir), start, end)
    staged = events.staged_log(read_table(spark, tables_dir, "game_events"))
    metrics = events.daily_metrics(staged.filter(F.col("day").between(F.lit(start), F.lit(end))), events.DAILY_ACTIVITY)
    return zero_fill(metrics, day_calendar(spark, start, end), ["day"], events.ACTIVITY_COLUMNS)


def derive_daily_columns(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The daily report's derived columns for every day.

    Same-row ratios (NULL when the divisor is 0), running totals within each
    calendar year, and day-over-day change, also from one year to the next. The windows
    run on one row per day.
    """
    daily = _activity_by_day(spark, tables_dir, start, end).withColumn("year", F.year("day"))
    return daily.select(
        "day",
        *events.ACTIVITY_COLUMNS,
        F.try_divide(F.col("arena_finishes"), F.col("active_users")).alias("finishes_per_active_user"),
        F.try_divide(F.col("reward_quantity"), F.col("arena_finishes")).alias("reward_per_finish"),
        F.try_divide(F.col("grade_ups"), F.col("active_users")).alias("grade_ups_per_active_user"),
        running_total("new_users", ["year"], "day").cast("bigint").alias("new_users_to_date"),
        running_total("reward_quantity", ["year"], "day").cast("bigint").alias("reward_quantity_to_date"),
        (F.col("active_users") - previous_value("active_users", [], "day")).alias("active_users_change"),
        (F.col("arena_finishes") - previous_value("arena_finishes", [], "day")).alias("arena_finishes_change"),
    )


MONTHLY_METRICS = ("new_users", "arena_finishes", "reward_quantity", "ticket_consumption", "grade_ups")


def derive_monthly_columns(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The monthly report's derived columns for every day.

    Per metric: the month-to-date sum, the whole month's total and its change from
    the previous month. Month totals are a grouped aggregate joined back, and the
    previous month is a join on the month shifted by one. The daily table (one row
    per day) feeds three branches, so it is checkpointed once to the shared
    checkpoint folder rather than recomputed from the event log for each.
    """
    checkpoint_root(spark)
    daily = _activity_by_day(spark, tables_dir, start, end).withColumn("month", month_start(F.col("day"))).checkpoint()
    totals = daily.groupBy("month").agg(*[F.sum(m).cast("bigint").alias(f"{m}_month_total") for m in MONTHLY_METRICS])
    previous = totals.select(
        F.add_months("month", 1).alias("month"), *[F.col(f"{m}_month_total").alias(f"_{m}_previous") for m in MONTHLY_METRICS]
    )
    monthly = totals.join(previous, "month", "left").select(
        "month",
        *[f"{m}_month_total" for m in MONTHLY_METRICS],
        *[(F.col(f"{m}_month_total") - F.col(f"_{m}_previous")).alias(f"{m}_month_change") for m in MONTHLY_METRICS],
    )
    to_date = daily.select(
        "day", "month", *[running_total(m, ["month"], "day").cast("bigint").alias(f"{m}_month_to_date") for m in MONTHLY_METRICS]
    )
    return to_date.join(monthly, "month", "left")


# ---------------------------------------------------------------- reference SQL (DuckDB)

COMMUNITY_REPORT_SQL = f"""WITH v AS ({visitors.DAILY_NEW_VISITORS_SQL}),
w AS (
  SELECT CAST(created_at AS DATE) AS day,
    count(*) FILTER (WHERE lower(rtrim(wallet)) = 'meta') AS meta,
    count(*) FILTER (WHERE lower(rtrim(wallet)) = 'face') AS face
  FROM game_users GROUP BY 1
),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-04-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
SELECT cal.day, CAST(coalesce(v.new_visitors, 0) AS BIGINT) AS new_visitors,
  CAST(coalesce(w.meta, 0) AS BIGINT) AS meta, CAST(coalesce(w.face, 0) AS BIGINT) AS face,
  CAST(coalesce(w.meta, 0) + coalesce(w.face, 0) AS BIGINT) AS total
FROM cal LEFT JOIN v USING (day) LEFT JOIN w USING (day)"""

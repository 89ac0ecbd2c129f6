"""Jobs over landed on-chain query responses: asset feeds, quest feeds, pack feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.times import month_after
from kpiforge.operators.calendar import day_calendar, month_calendar
from kpiforge.operators.dedup import pick_one
from kpiforge.operators.periods import window_closed_months, window_previous_month
from kpiforge.operators.series import carry_forward
from kpiforge.session import new_work_dir
from kpiforge.sources.feeds import feed_rows as unwrap_feed_rows
from kpiforge.sources.tables import read_table

FEED_ORDER = ("fetched_at", "response_id", "position")


def measure(name: str) -> Column:
    """A measure of a feed row; NULL when absent or NULL."""
    return F.try_element_at(F.col("measures"), F.lit(name))


def measure_or_zero_when_absent(name: str) -> Column:
    """A measure that is 0 when its key is absent but stays NULL when present and NULL."""
    return F.when(F.map_contains_key(F.col("measures"), F.lit(name)), measure(name)).otherwise(F.lit(0.0))


def landed_feed_rows(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Typed feed rows of the landed responses, optionally of some query names only."""
    responses = read_table(spark, tables_dir, "feed_responses")
    if names is not None:
        responses = responses.filter(F.col("query_name").isin(list(names)))
    return unwrap_feed_rows(responses)[0]


def one_row_per_day(rows: DataFrame, keep: str = "first") -> DataFrame:
    """One feed row per (query_name, day), first or last by fetch time, response and position."""
    return pick_one(rows, ["query_name", "day"], FEED_ORDER, keep)


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed responses unwrapped into one typed row per result row.

    Rows and rejects are written beside each other; returns the rows as stored.
    """
    rows, rejects = unwrap_feed_rows(read_table(spark, tables_dir, "feed_responses"))
    path = new_work_dir(spark, "feed-rows")
    rejects.write.parquet(f"{path}/rejects")
    rows.write.parquet(f"{path}/rows")
    return spark.read.parquet(f"{path}/rows")


def feed_one_row_per_day(spark: SparkSession, tables_dir: str, keep: str = "first") -> DataFrame:
    """One feed row per query and day, as the daily feed jobs choose it."""
    return one_row_per_day(landed_feed_rows(spark, tables_dir), keep)


# ---------------------------------------------------------------- asset feeds

def asset_feed_values(first_rows: DataFrame) -> DataFrame:
    """Minted, burned and highest price per asset query and day, prices carried within runs.

    Quantities are 0 when their key is absent and NULL when present but NULL; the
    non-agent queries have none. A NULL price takes the last price of the same query
    within the unbroken run of consecutive days ending at that day.
    """
    is_agent = F.col("query_name").isin(list(presets.AGENT_ASSETS))
    quantities = {
        "minted": presets.MINTED_KEY,
        "quest_burned": presets.QUEST_BURNED_KEY,
        "dao_burned": presets.DAO_BURNED_KEY,
    }
    values = first_rows.select(
        "query_name",
        "day",
        *[F.when(is_agent, measure_or_zero_when_absent(key)).try_cast("bigint").alias(name) for name, key in quantities.items()],
        measure(presets.HIGH_PRICE_KEY).alias("high_price"),
    )
    return carry_forward(values, ["query_name"], "day", ["high_price"], bridge_gaps=False)


def asset_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The on-chain asset jobs: per asset query and day, flows and the carried highest price."""
    rows = landed_feed_rows(spark, tables_dir, presets.TRADED_ASSETS)
    return asset_feed_values(one_row_per_day(rows, "first"))


# ---------------------------------------------------------------- quest feeds

def _completions() -> Column:
    return F.coalesce(measure(presets.QUEST_COMPLETIONS_KEY), F.lit(0.0)).try_cast("bigint")


def pick_larger_source(
    first_rows: DataFrame,
    start: dt.date = presets.YEAR_START,
    end: dt.date = presets.YEAR_END,
) -> DataFrame:
    """Per calendar day: global completions if larger than daily, else daily if positive, else 0."""
    counts = first_rows.select("query_name", "day", _completions().alias("completions"))
    daily = counts.filter(F.col("query_name") == presets.QUEST_DAILY).select("day", F.col("completions").alias("daily"))
    global_ = counts.filter(F.col("query_name") == presets.QUEST_GLOBAL).select("day", F.col("completions").alias("global"))
    calendar = day_calendar(first_rows.sparkSession, start, end)
    joined = calendar.join(daily, "day", "left").join(global_, "day", "left")
    d = F.coalesce(F.col("daily"), F.lit(0)).cast("bigint")
    g = F.coalesce(F.col("global"), F.lit(0)).cast("bigint")
    return joined.select(
        "day",
        d.alias("daily"),
        g.alias("global"),
        F.when(g > d, g).when(d > 0, d).otherwise(F.lit(0)).cast("bigint").alias("completions"),
    )


def quest_daily_global_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily quest job: reconcile the daily and global quest feeds per day."""
    rows = landed_feed_rows(spark, tables_dir, [presets.QUEST_DAILY, presets.QUEST_GLOBAL])
    return pick_larger_source(one_row_per_day(rows, "first"))


def union_max_by_day(rows: DataFrame) -> DataFrame:
    """Largest completion count per day over every row of every feed given."""
    return rows.groupBy("day").agg(F.max(_completions()).cast("bigint").alias("completions"))


def quest_monthly_union_max(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """The monthly quest reconciliation over closed months."""
    rows = landed_feed_rows(spark, tables_dir, [presets.QUEST_DAILY, presets.QUEST_GLOBAL])
    return union_max_by_day(window_closed_months(rows, as_of))


def previous_month_daily(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Last month's completions per day, the last landed row of each day winning."""
    last_rows = one_row_per_day(window_previous_month(rows, as_of), "last")
    return last_rows.select("day", _completions().alias("completions"))


def quest_weekly_previous_month(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """The monthly weekly-quest job: last month's daily weekly-quest completions."""
    return previous_month_daily(landed_feed_rows(spark, tables_dir, [presets.QUEST_WEEKLY]), as_of)


def _first_half_length(month: Column) -> Column:
    return F.when(F.dayofmonth(F.last_day(month)) == 30, F.lit(14)).otherwise(F.lit(15))


def half_month_totals(
    daily: DataFrame,
    first_month: dt.date = presets.YEAR_START,
    last_month: dt.date = presets.YEAR_END,
) -> DataFrame:
    """Two rows per month: sums over days 1-14 and 15-30 in 30-day months, else 1-15 and 16-end.

    An empty half is 0, and the halves add up to the month.
    """
    months = month_calendar(daily.sparkSession, first_month, last_month)
    cut = _first_half_length(F.col("month"))
    halves = months.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("half"), F.col("month").alias("first_day"), F.date_add("month", cut - 1).alias("last_day")),
                F.struct(F.lit(2).alias("half"), F.date_add("month", cut).alias("first_day"), F.last_day("month").alias("last_day")),
            )
        ).alias("h"),
    ).select("month", "h.half", "h.first_day", "h.last_day")
    day_month = F.trunc("day", "month").cast("date")
    assigned = daily.select(
        day_month.alias("month"),
        F.when(F.dayofmonth("day") <= _first_half_length(day_month), F.lit(1)).otherwise(F.lit(2)).alias("half"),
        "completions",
    )
    sums = assigned.groupBy("month", "half").agg(F.sum("completions").alias("completions"))
    return halves.join(sums, ["month", "half"], "left").select(
        "month", "half", "first_day", "last_day", F.coalesce("completions", F.lit(0)).cast("bigint").alias("completions")
    )


def half_month_quest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium quest completions of every month, split into halves with true bounds."""
    rows = landed_feed_rows(spark, tables_dir, [presets.QUEST_PREMIUM])
    daily = one_row_per_day(rows, "last").select("day", _completions().alias("completions"))
    return half_month_totals(daily)


def quest_summary(
    union_max: DataFrame, weekly: DataFrame, halves: DataFrame, as_of: dt.date
) -> DataFrame:
    """Month-end quest figures as one long table of (report, period, completions)."""
    premium_month = month_after(as_of, -1)
    return (
        union_max.select(F.lit("daily_global").alias("report"), F.col("day").alias("period_start"), F.col("day").alias("period_end"), "completions")
        .unionByName(
            weekly.select(F.lit("weekly").alias("report"), F.col("day").alias("period_start"), F.col("day").alias("period_end"), "completions")
        )
        .unionByName(
            halves.filter(F.col("month") == F.lit(premium_month)).select(
                F.lit("premium").alias("report"), F.col("first_day").alias("period_start"), F.col("last_day").alias("period_end"), "completions"
            )
        )
    )


def quest_report(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """Month-end quest figures: reconciled daily/global, weekly and premium half-month totals."""
    names = [presets.QUEST_DAILY, presets.QUEST_GLOBAL, presets.QUEST_WEEKLY, presets.QUEST_PREMIUM]
    rows = landed_feed_rows(spark, tables_dir, names)
    union_max = union_max_by_day(window_closed_months(rows.filter(F.col("query_name").isin(names[:2])), as_of))
    weekly = previous_month_daily(rows.filter(F.col("query_name") == presets.QUEST_WEEKLY), as_of)
    premium_daily = one_row_per_day(rows.filter(F.col("query_name") == presets.QUEST_PREMIUM), "last").select(
        "day", _completions().alias("completions")
    )
    halves = half_month_totals(premium_daily, month_after(as_of, -1), month_after(as_of, -1))
    return quest_summary(union_max, weekly, halves, as_of)


# ---------------------------------------------------------------- pack feeds

PACK_FEEDS = {
    presets.PACK_CONTRIBUTION_FEED: presets.CONTRIBUTION_PACKS,
    presets.PACK_AIRDROP_FEED: presets.AIRDROP_PACKS,
}


def pack_cells(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Last month's pack counts as (query_name, day, pack, quantity) cells.

    The last landed row of each day wins; values are truncated toward zero and an
    absent or NULL measure gives a NULL cell, which clears the report cell.
    """
    last_rows = one_row_per_day(window_previous_month(rows, as_of), "last")
    packs = None
    for name, pack_list in PACK_FEEDS.items():
        listed = F.array(*[F.lit(p) for p in pack_list])
        cond = F.col("query_name") == F.lit(name)
        packs = F.when(cond, listed) if packs is None else packs.when(cond, listed)
    cells = last_rows.select("query_name", "day", "measures", F.explode(packs).alias("pack"))
    return cells.select(
        "query_name", "day", "pack", F.try_element_at(F.col("measures"), F.col("pack")).try_cast("bigint").alias("quantity")
    )


def pack_feed_monthly_report(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """The monthly pack jobs: last month's contribution and airdrop pack counts per day."""
    return pack_cells(landed_feed_rows(spark, tables_dir, list(PACK_FEEDS)), as_of)

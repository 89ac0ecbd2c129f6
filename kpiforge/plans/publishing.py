"""Writing the jobs' figures into reports that exist already.

``PUBLICATIONS`` says for each job which cells of its report it writes, and how: most update
the rows of known days, some also append new ones. ``morning_run`` publishes single cells,
each metric on the day for which its source is complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.times import month_label
from kpiforge.operators.merge import report_update, report_update_block, report_update_composite, report_upsert, update_cells
from kpiforge.plans import accounts, events, feeds, market, reports, visitors
from kpiforge.session import new_work_dir
from kpiforge.sinks.report_csv import report_export


@dataclass(frozen=True)
class Publication:
    """A job, the key of its rows in the report, the columns it writes and the merge that writes them."""

    job: Callable[..., DataFrame]
    keys: Sequence[str]
    columns: Sequence[str]
    merge: Callable[[DataFrame, DataFrame, Sequence[str], Sequence[str]], DataFrame] = report_update


def merge_half_months(report: DataFrame, figures: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Half months are found by their labels, such as '2024_January' and 'first half'."""
    period = F.when(F.col("half") == 1, F.lit("first half")).otherwise(F.lit("second half"))
    labelled = figures.select(month_label(F.col("month")).alias("month"), period.alias("period"), *columns)
    return report_update_composite(report, labelled, *keys, columns)


PUBLICATIONS = {
    "asset_feeds": Publication(feeds.asset_feed_report, ["query_name", "day"], ["minted", "quest_burned", "dao_burned", "high_price"]),
    "community": Publication(reports.community_report, ["day"], ["new_visitors", "meta", "face", "total"], report_upsert),
    "country_visitors": Publication(visitors.country_visitor_report, ["country", "day"], ["new_visitors", "cumulative"], report_upsert),
    "event_metrics": Publication(events.daily_event_metrics_report, ["day"], events.ACTIVITY_COLUMNS),
    "items_and_rarities": Publication(events.event_item_rarity_report, ["day"], events.ITEM_RARITY_COLUMNS),
    "open_prices": Publication(market.daily_open_price, ["asset", "day"], ["open_price"], report_upsert),
    "high_prices": Publication(market.high_price_carried, ["asset", "day"], ["published_price"]),
    "half_month_quests": Publication(feeds.half_month_quest_totals, ["month", "period"], ["completions"], merge_half_months),
    "daily_quests": Publication(feeds.quest_daily_global_pick, ["day"], ["completions"]),
    "monthly_quests": Publication(feeds.quest_monthly_union_max, ["day"], ["completions"]),
    "weekly_quests": Publication(feeds.quest_weekly_previous_month, ["day"], ["completions"]),
    "pack_feeds": Publication(feeds.pack_feed_monthly_report, ["query_name", "day", "pack"], ["quantity"], report_update_block),
    "ranks": Publication(accounts.rank_distribution_report, ["month"], [label for _, label in presets.BADGES + presets.TIERS]),
}


def publish(spark: SparkSession, tables_dir: str, name: str, report: DataFrame, **parameters) -> DataFrame:
    """``report`` with the figures of publication ``name`` written into it; other cells stay as they are."""
    publication = PUBLICATIONS[name]
    figures = publication.job(spark, tables_dir, **parameters)
    return publication.merge(report, figures, publication.keys, publication.columns)


# ---------------------------------------------------------------- the morning run

@dataclass(frozen=True)
class PublicationDay:
    """The day that a metric is published for: so many days before the current one in a time zone."""

    lag: int = 1
    zone: str = "UTC"

    def on(self, now: dt.datetime) -> dt.date:
        return now.astimezone(ZoneInfo(self.zone)).date() - dt.timedelta(days=self.lag)


#: Metrics whose day differs from the UTC day before; they also open a new day's row.
EARLY_METRICS = {"open_price": PublicationDay(lag=0), "new_visitors": PublicationDay(zone=presets.KOREA_TZ)}


def cells_to_publish(report: Callable[..., DataFrame], spark: SparkSession, tables_dir: str, now: dt.datetime) -> DataFrame:
    """One (day, metric, value) per column of a report job, on the column's publication day."""
    days = {day.on(now) for day in (PublicationDay(), *EARLY_METRICS.values())}
    rows = report(spark, tables_dir, start=min(days), end=max(days))
    metrics = [name for name in rows.columns if name != "day"]
    cells = [
        F.struct(F.lit(EARLY_METRICS.get(name, PublicationDay()).on(now)).alias("due"), F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
        for name in metrics
    ]
    return rows.select("day", F.inline(F.array(*cells))).where("day = due").select("day", "metric", "value")


def morning_run(
    spark: SparkSession, tables_dir: str, now: dt.datetime, existing: dict[str, DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish the morning's cells into the ``existing`` reports 'daily_kpi' and 'community'.

    Returns the updated reports and the cells written, as (report, metric, day, value). Cells
    whose day a report lacks are not written, unless their metric opens new days.
    """
    jobs = {"daily_kpi": reports.daily_kpi_report, "community": reports.community_report}
    updated, written = {}, []
    for name, report in existing.items():
        path = new_work_dir(spark, f"cells-{name}")
        cells_to_publish(jobs[name], spark, tables_dir, now).write.parquet(path)
        updated[name], cells = update_cells(report, spark.read.parquet(path), "day", list(EARLY_METRICS))
        written.append(cells.select(F.lit(name).alias("report"), "metric", "day", "value"))
    return updated, reduce(DataFrame.unionByName, written)


# ---------------------------------------------------------------- the month-end run


def month_end_cells(spark: SparkSession, tables_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    """Last month's figures for the reports 'quest' and 'pack', as (metric, period_start, value) cells."""
    quests = feeds.quest_report(spark, tables_dir, as_of).select(F.col("report").alias("metric"), "period_start", F.col("completions").alias("value"))
    packs = feeds.pack_feed_monthly_report(spark, tables_dir, as_of).select(
        F.col("pack").alias("metric"), F.col("day").alias("period_start"), F.col("quantity").alias("value")
    )
    labels = [label for _, label in presets.BADGES + presets.TIERS]
    ranks = accounts.rank_distribution_report(spark, tables_dir, as_of).unpivot(["month"], labels, "metric", "value")
    return {"quest": quests, "pack": packs.unionByName(ranks.select("metric", F.col("month").alias("period_start"), "value"))}


def month_end_run(
    spark: SparkSession, tables_dir: str, as_of: dt.date, existing: dict[str, DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Write last month's figures into the ``existing`` reports 'quest' and 'pack' (metric, period_start, value and others).

    Returns the updated reports, the cells written and those skipped because their report
    lacks them. Only these cells change, and a NULL quantity clears the old one.
    """
    key = ["metric", "period_start"]
    updated, written, skipped = {}, [], []
    for name, cells in month_end_cells(spark, tables_dir, as_of).items():
        path = new_work_dir(spark, f"cells-{name}")
        cells.write.parquet(path)
        cells, report = spark.read.parquet(path), existing[name]
        updated[name] = report_update(report, cells, key, ["value"])
        named = cells.select(F.lit(name).alias("report"), *key, F.col("value").cast("bigint").alias("value"))
        written.append(named.join(report.select(*key), key, "left_semi").select(*named.columns))
        skipped.append(named.join(report.select(*key), key, "left_anti").select(*named.columns))
    return updated, reduce(DataFrame.unionByName, written), reduce(DataFrame.unionByName, skipped)


# ---------------------------------------------------------------- the daily metrics as a file

#: Columns of the published daily metrics under their display labels.
ACTIVITY_LAYOUT = (
    ("day", "Date"),
    ("new_users", "New Users"),
    ("active_users", "Active Users"),
    ("arena_finishes", "Arena Finishes"),
    ("reward_quantity", "Arena Rewards"),
    ("ticket_consumption", "Ticket Consumption"),
    ("grade_ups", "Grade Ups"),
)


def export_activity(spark: SparkSession, figures: DataFrame, folder: str) -> str:
    """Publish daily metrics as ``daily_metrics.csv`` in ``folder``, in place of an earlier file; returns its path."""
    return report_export(spark, figures, ACTIVITY_LAYOUT, new_work_dir(spark, "export"), f"{folder}/daily_metrics.csv", "day")


def activity_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published file of the daily metrics, line by line."""
    path = export_activity(spark, events.daily_event_metrics_report(spark, tables_dir), new_work_dir(spark, "published"))
    text = spark.read.text(path, wholetext=True).select(F.split(F.regexp_replace("value", "\n$", ""), "\n").alias("lines"))
    return text.select(F.posexplode("lines").alias("place", "line")).select((F.col("place") + 1).alias("line_no"), "line")

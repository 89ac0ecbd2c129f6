"""Account KPIs: wallet sign-ups and rank distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.labels import normalized
from kpiforge.functions.times import month_after, utc_day, utc_timestamp
from kpiforge.sources.tables import read_table


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def wallet_counts(users: DataFrame) -> DataFrame:
    """Accounts per UTC creation day by wallet: meta, face and their total.

    Wallet names are compared ignoring case and trailing spaces. A day with only
    other wallets still gets a row, with zeros.
    """
    wallet = normalized(F.col("wallet"))
    meta, face = presets.WALLETS
    counted = users.select(utc_day(F.col("created_at")).alias("day"), wallet.alias("w")).groupBy("day").agg(
        F.count_if(F.col("w") == F.lit(meta)).cast("bigint").alias("meta"),
        F.count_if(F.col("w") == F.lit(face)).cast("bigint").alias("face"),
    )
    return counted.withColumn("total", F.col("meta") + F.col("face"))


def wallet_signups(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """Daily sign-ups by wallet over the whole previous and current month of ``as_of``."""
    users = read_table(spark, tables_dir, "game_users")
    start, end = _utc_midnight(month_after(as_of, -1)), _utc_midnight(month_after(as_of, 1))
    in_range = users.filter((F.col("created_at") >= utc_timestamp(start)) & (F.col("created_at") < utc_timestamp(end)))
    return wallet_counts(in_range)


def rank_counts(ranks: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for the month of ``as_of`` with the count of every known badge and tier.

    A single global aggregate: tasks count their rows and only the per-task counts
    are combined.
    """
    badges = [F.count_if(F.col("badge") == F.lit(code)).cast("bigint").alias(label) for code, label in presets.BADGES]
    tiers = [F.count_if(F.col("tier") == F.lit(code)).cast("bigint").alias(label) for code, label in presets.TIERS]
    counts = ranks.agg(*badges, *tiers)
    return counts.select(F.lit(as_of.replace(day=1)).alias("month"), *counts.columns)


def _long_form(wide: DataFrame, labels: list[str], name: str) -> DataFrame:
    stacked = ", ".join(f"'{label}', `{label}`" for label in labels)
    return wide.select("month", F.expr(f"stack({len(labels)}, {stacked}) AS ({name}, users)"))


def rank_distribution_report(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """The monthly rank row: badge and tier counts filed under the first of ``as_of``'s month."""
    return rank_counts(read_table(spark, tables_dir, "user_ranks"), as_of)


def badge_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Accounts per known badge in the current rank snapshot, one row per badge."""
    wide = rank_counts(read_table(spark, tables_dir, "user_ranks"), as_of)
    return _long_form(wide, [label for _, label in presets.BADGES], "badge")


def tier_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Accounts per known tier in the current rank snapshot, one row per tier."""
    wide = rank_counts(read_table(spark, tables_dir, "user_ranks"), as_of)
    return _long_form(wide, [label for _, label in presets.TIERS], "tier")


# ---------------------------------------------------------------- reference SQL (DuckDB)

WALLET_SIGNUPS_SQL = """
SELECT CAST(created_at AS DATE) AS day,
  CAST(count(*) FILTER (WHERE lower(rtrim(wallet)) = 'meta') AS BIGINT) AS meta,
  CAST(count(*) FILTER (WHERE lower(rtrim(wallet)) = 'face') AS BIGINT) AS face,
  CAST(count(*) FILTER (WHERE lower(rtrim(wallet)) IN ('meta', 'face')) AS BIGINT) AS total
FROM game_users
WHERE created_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1"""

BADGE_DISTRIBUTION_SQL = """
SELECT DATE '2024-04-01' AS month, l.badge, CAST(count(r.nid) AS BIGINT) AS users
FROM (VALUES (1, 'red'), (2, 'titanium')) l(code, badge)
LEFT JOIN user_ranks r ON r.badge = l.code
GROUP BY l.badge"""

TIER_DISTRIBUTION_SQL = """
SELECT DATE '2024-04-01' AS month, l.tier, CAST(count(r.nid) AS BIGINT) AS users
FROM (VALUES (1, 'iron'), (2, 'bronze'), (3, 'silver'), (4, 'gold'), (5, 'platinum')) l(code, tier)
LEFT JOIN user_ranks r ON r.tier = l.code
GROUP BY l.tier"""

RANK_DISTRIBUTION_REPORT_SQL = """
SELECT DATE '2024-04-01' AS month,
  CAST(count(*) FILTER (WHERE badge = 1) AS BIGINT) AS red,
  CAST(count(*) FILTER (WHERE badge = 2) AS BIGINT) AS titanium,
  CAST(count(*) FILTER (WHERE tier = 1) AS BIGINT) AS iron,
  CAST(count(*) FILTER (WHERE tier = 2) AS BIGINT) AS bronze,
  CAST(count(*) FILTER (WHERE tier = 3) AS BIGINT) AS silver,
  CAST(count(*) FILTER (WHERE tier = 4) AS BIGINT) AS gold,
  CAST(count(*) FILTER (WHERE tier = 5) AS BIGINT) AS platinum
FROM user_ranks"""

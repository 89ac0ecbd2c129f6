"""Web visitor KPIs: first visits, new visitors per day and per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.times import local_day
from kpiforge.operators.dedup import distinct_by_key
from kpiforge.operators.series import running_total
from kpiforge.sources.tables import read_table


def first_visits(visits: DataFrame, tz: str = presets.KOREA_TZ) -> DataFrame:
    """One row per visitor: first visit time, its visit id, local day and country, and visit count.

    Repeated rows of a visit count once. The first visit is the smallest
    (ts, visit_id); ``min`` of that struct aggregates map-side, so a visitor with a
    large share of all visits (a crawler) costs one partial row per task.
    """
    unique = distinct_by_key(visits.select("visit_id", "visitor_id", "ts", "country"), ["visit_id"])
    firsts = unique.groupBy("visitor_id").agg(
        F.min(F.struct("ts", "visit_id", "country")).alias("first"),
        F.count("*").cast("bigint").alias("visits"),
    )
    return firsts.select(
        "visitor_id",
        F.col("first.ts").alias("first_ts"),
        F.col("first.visit_id").alias("first_visit_id"),
        local_day(F.col("first.ts"), tz).alias("day"),
        F.col("first.country").alias("country"),
        "visits",
    )


def new_visitor_counts(firsts: DataFrame) -> DataFrame:
    """Visitors whose first visit falls on each local day."""
    return firsts.groupBy("day").agg(F.count("*").cast("bigint").alias("new_visitors"))


def new_visitor_counts_by_country(firsts: DataFrame) -> DataFrame:
    """New visitors per local day and country of the first visit; NULL is its own group."""
    return firsts.groupBy("day", "country").agg(F.count("*").cast("bigint").alias("new_visitors"))


def country_series(by_country: DataFrame) -> DataFrame:
    """Per country, every day from its first new visitor to the last reported day.

    Quiet days get 0 and ``cumulative`` is the running total. Each country's
    calendar is generated from its own first day; the last reported day is a
    one-row aggregate joined on a constant key (a broadcast of one row).
    """
    known = by_country.filter(F.col("country").isNotNull())
    last_day = by_country.agg(F.max("day").alias("_last")).withColumn("_k", F.lit(0))
    first_days = known.groupBy("country").agg(F.min("day").alias("_first")).withColumn("_k", F.lit(0))
    calendar = first_days.join(F.broadcast(last_day), "_k").select(
        "country", F.explode(F.sequence("_first", "_last")).alias("day")
    )
    series = calendar.join(known, ["country", "day"], "left").select(
        "day", "country", F.coalesce("new_visitors", F.lit(0)).cast("bigint").alias("new_visitors")
    )
    return series.withColumn("cumulative", running_total("new_visitors", ["country"], "day").cast("bigint"))


def _firsts(spark: SparkSession, tables_dir: str, tz: str = presets.KOREA_TZ) -> DataFrame:
    return first_visits(read_table(spark, tables_dir, "web_visits"), tz)


def visitor_first_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web visitor's first visit, its Korean-time day and country, and their visit count."""
    return _firsts(spark, tables_dir)


def daily_new_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New web visitors per Korean-time day."""
    return new_visitor_counts(_firsts(spark, tables_dir))


def new_visitors_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New web visitors per Korean-time day and country of first visit, every country kept."""
    return new_visitor_counts_by_country(_firsts(spark, tables_dir))


def country_visitor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: daily new visitors from its first appearance on, with running total."""
    return country_series(new_visitor_counts_by_country(_firsts(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FIRST_VISITS_SQL = """unique_visits AS (
  SELECT DISTINCT ON (visit_id) visit_id, visitor_id, ts, country FROM web_visits
),
firsts AS (
  SELECT visitor_id, ts AS first_ts, visit_id AS first_visit_id, country, visits FROM (
    SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY ts, visit_id) AS rn,
           count(*) OVER (PARTITION BY visitor_id) AS visits
    FROM unique_visits
  ) WHERE rn = 1
)"""

VISITOR_FIRST_VISIT_SQL = f"""WITH {FIRST_VISITS_SQL}
SELECT visitor_id, first_ts, first_visit_id, CAST(first_ts AT TIME ZONE 'Asia/Seoul' AS DATE) AS day, country,
       CAST(visits AS BIGINT) AS visits
FROM firsts"""

DAILY_NEW_VISITORS_SQL = f"""WITH {FIRST_VISITS_SQL}
SELECT CAST(first_ts AT TIME ZONE 'Asia/Seoul' AS DATE) AS day, CAST(count(*) AS BIGINT) AS new_visitors
FROM firsts GROUP BY 1"""

NEW_VISITORS_BY_COUNTRY_SQL = f"""WITH {FIRST_VISITS_SQL}
SELECT CAST(first_ts AT TIME ZONE 'Asia/Seoul' AS DATE) AS day, country, CAST(count(*) AS BIGINT) AS new_visitors
FROM firsts GROUP BY 1, 2"""

COUNTRY_VISITOR_REPORT_SQL = f"""WITH n AS ({NEW_VISITORS_BY_COUNTRY_SQL}),
k AS (SELECT * FROM n WHERE country IS NOT NULL),
bounds AS (SELECT country, min(day) AS first_day FROM k GROUP BY country),
last AS (SELECT max(day) AS last_day FROM n),
cal AS (
  SELECT country, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM bounds, last
)
SELECT cal.day, cal.country, CAST(coalesce(k.new_visitors, 0) AS BIGINT) AS new_visitors,
  CAST(sum(coalesce(k.new_visitors, 0)) OVER (PARTITION BY cal.country ORDER BY cal.day) AS BIGINT) AS cumulative
FROM cal LEFT JOIN k ON k.country = cal.country AND k.day = cal.day"""

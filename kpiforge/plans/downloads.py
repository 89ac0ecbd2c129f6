"""CDN download counts: tracked entries, the 60-second throttle, daily and monthly counts, summary files."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.times import month_label, utc_day
from kpiforge.operators.calendar import day_calendar, with_categories
from kpiforge.operators.merge import report_upsert
from kpiforge.operators.throttle import throttle_dedup
from kpiforge.session import new_work_dir
from kpiforge.sinks.summary_text import read_summary_lines, summary_texts, write_summary_files
from kpiforge.sources.tables import read_table


def file_label(url: Column) -> Column:
    """Last path segment of a URL without its last extension."""
    return F.regexp_replace(F.substring_index(url, "/", -1), r"\.[^.]*$", "")


def tracked_entries(logs: DataFrame, urls: Sequence[str] = presets.TRACKED_URLS) -> DataFrame:
    """Load-balancer entries whose request URL is exactly one of ``urls``.

    The filter is on nested fields and pushes down to the Parquet scan. The day is
    the half-open UTC day of the entry, so 23:59:59.5 belongs to its own day.
    """
    url = F.col("httpRequest.requestUrl")
    rows = logs.filter((F.col("resource.type") == F.lit(presets.LOAD_BALANCER)) & url.isin(list(urls)))
    return rows.select(
        "insertId",
        file_label(url).alias("file"),
        url.alias("url"),
        utc_day(F.col("timestamp")).alias("day"),
        "timestamp",
        F.col("httpRequest.status").alias("status"),
    )


def throttled(entries: DataFrame, gap_seconds: int = presets.THROTTLE_SECONDS) -> DataFrame:
    """Entries counted by the throttle, per URL and UTC day (the chain restarts daily)."""
    return throttle_dedup(
        entries.select("insertId", "url", "day", "timestamp"), ["url", "day"], "timestamp", "insertId", gap_seconds
    )


def daily_counts(
    kept: DataFrame,
    urls: Sequence[str] = presets.TRACKED_URLS,
    start: dt.date = presets.YEAR_START,
    end: dt.date = presets.YEAR_END,
) -> DataFrame:
    """Kept entries per tracked file and calendar day, 0 on days without any."""
    counts = kept.groupBy("url", "day").agg(F.count("*").cast("bigint").alias("downloads"))
    calendar = with_categories(day_calendar(kept.sparkSession, start, end), "url", list(urls))
    joined = calendar.join(counts, ["url", "day"], "left")
    return joined.select(file_label(F.col("url")).alias("file"), "day", F.coalesce("downloads", F.lit(0)).cast("bigint").alias("downloads"))


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Downloads per file and calendar month, recomputed from the daily counts."""
    month = F.trunc("day", "month").cast("date")
    totals = daily.groupBy("file", month.alias("month")).agg(F.sum("downloads").cast("bigint").alias("downloads"))
    return totals.select("file", "month", month_label(F.col("month")).alias("label"), "downloads")


def merge_daily(history: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Daily counts after a run: a rerun day replaces its count, it is never added twice."""
    if history is None:
        return fresh
    return report_upsert(history, fresh, ["file", "day"], ["downloads"])


def kept_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked download requests of a tables folder that the throttle keeps."""
    return throttled(tracked_entries(read_table(spark, tables_dir, "cdn_requests")))


def tracked_download_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the tracked download files, labelled by file and UTC day, before throttling."""
    return tracked_entries(read_table(spark, tables_dir, "cdn_requests"))


def throttle_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked download requests kept by the 60-second throttle."""
    return kept_entries(spark, tables_dir)


def daily_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttled download count per tracked file and day of the year."""
    return daily_counts(kept_entries(spark, tables_dir))


def monthly_download_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly download totals per tracked file."""
    return monthly_totals(daily_counts(kept_entries(spark, tables_dir)))


def write_download_summaries(
    spark: SparkSession, daily: DataFrame, out_dir: str, history: DataFrame | None = None
) -> DataFrame:
    """Merge fresh daily counts into the history, recompute months and write the files.

    Returns the merged daily counts. Each run has a staging folder of its own, and its files
    take the place of those of earlier runs.
    """
    merged = merge_daily(history, daily)
    texts = summary_texts(merged, monthly_totals(merged))
    write_summary_files(spark, texts, out_dir, f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}")
    return merged


def download_summary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The download job end to end; returns the written summary lines read back."""
    out_dir = new_work_dir(spark, "download-summaries")
    write_download_summaries(spark, daily_counts(kept_entries(spark, tables_dir)), out_dir)
    return read_summary_lines(spark, out_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRACKED_ENTRIES_SQL = """tracked AS (
  SELECT insertId, regexp_replace(split_part(httpRequest.requestUrl, '/', -1), '\\.[^.]*$', '') AS file,
         httpRequest.requestUrl AS url, CAST(timestamp AS DATE) AS day, timestamp, httpRequest.status AS status
  FROM cdn_requests
  WHERE resource.type = 'http_load_balancer'
    AND httpRequest.requestUrl IN ('https://cdn.playfield.test/Launcher.exe', 'https://cdn.playfield.test/Patch.zip')
)"""

TRACKED_DOWNLOAD_ENTRIES_SQL = f"WITH {TRACKED_ENTRIES_SQL} SELECT * FROM tracked"

# The throttle as a recursive walk: from the first entry of each (url, day), the next
# kept entry is the first one more than 60 s after the current kept one.
THROTTLE_DEDUP_SQL = f"""WITH RECURSIVE {TRACKED_ENTRIES_SQL},
e AS (
  SELECT insertId, url, day, timestamp, epoch_us(timestamp) AS us,
         row_number() OVER (PARTITION BY url, day ORDER BY timestamp, insertId) AS rn
  FROM tracked
),
chain AS (
  SELECT insertId, url, day, timestamp, us FROM e WHERE rn = 1
  UNION ALL
  SELECT n.insertId, n.url, n.day, n.timestamp, n.us
  FROM chain c, LATERAL (
    SELECT insertId, url, day, timestamp, us FROM e
    WHERE e.url = c.url AND e.day = c.day AND e.us > c.us + 60000000
    ORDER BY e.us, e.insertId LIMIT 1
  ) n
)
SELECT insertId, url, day, timestamp FROM chain"""

DAILY_DOWNLOADS_SQL = f"""WITH kept AS ({THROTTLE_DEDUP_SQL}),
cal AS (
  SELECT u.url, CAST(d AS DATE) AS day
  FROM (VALUES ('https://cdn.playfield.test/Launcher.exe'), ('https://cdn.playfield.test/Patch.zip')) u(url),
       range(DATE '2023-04-01', DATE '2024-04-01', INTERVAL 1 DAY) r(d)
),
counts AS (SELECT url, day, count(*) AS n FROM kept GROUP BY 1, 2)
SELECT regexp_replace(split_part(cal.url, '/', -1), '\\.[^.]*$', '') AS file, cal.day,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS downloads
FROM cal LEFT JOIN counts USING (url, day)"""

MONTHLY_DOWNLOAD_TOTALS_SQL = f"""WITH daily AS ({DAILY_DOWNLOADS_SQL})
SELECT file, CAST(date_trunc('month', day) AS DATE) AS month, strftime(date_trunc('month', day), '%Y_%B') AS label,
       CAST(sum(downloads) AS BIGINT) AS downloads
FROM daily GROUP BY 1, 2, 3"""

"""Download summary text files: daily lines, a blank line, then monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sinks.files import partition_values, publish_single_file

SUFFIX = "_Download_Count.txt"


def summary_texts(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row per file with its whole summary text.

    Lines are gathered per file, sorted by date, so each collected list holds one
    line per reported day or month -- bounded by the calendar, not by traffic.
    """
    day_lines = daily.groupBy("file").agg(
        F.sort_array(
            F.collect_list(F.struct("day", F.format_string("%s: %d", F.date_format("day", "yyyy-MM-dd"), "downloads").alias("line")))
        ).alias("d")
    )
    month_lines = monthly.groupBy("file").agg(
        F.sort_array(
            F.collect_list(F.struct("month", F.format_string("%s_Total_Count: %d", "label", "downloads").alias("line")))
        ).alias("m")
    )
    joined = day_lines.join(month_lines, "file", "full_outer")
    text = F.concat_ws(
        "\n",
        F.array_join(F.transform(F.coalesce("d", F.array()), lambda s: s.getField("line")), "\n"),
        F.lit(""),
        F.array_join(F.transform(F.coalesce("m", F.array()), lambda s: s.getField("line")), "\n"),
    )
    return joined.select("file", text.alias("text"))


def write_summary_files(spark: SparkSession, texts: DataFrame, out_dir: str, staging_dir: str) -> list[str]:
    """Write ``<out_dir>/<file>_Download_Count.txt`` for every row of ``texts``.

    Each file is written by Spark as one partition of a staging folder this run
    creates, then published under its final name.
    """
    texts.repartition("file").write.mode("error").partitionBy("file").text(staging_dir)
    files = partition_values(spark, staging_dir, "file")
    published = []
    for name in files:
        target = f"{out_dir.rstrip('/')}/{name}{SUFFIX}"
        publish_single_file(spark, f"{staging_dir}/file={name}", target)
        published.append(target)
    return published


def read_summary_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary files of ``out_dir`` as (file, 1-based line_no, line), line ends removed."""
    raw = spark.read.text(f"{out_dir.rstrip('/')}/*{SUFFIX}", wholetext=True)
    named = raw.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)" + SUFFIX.replace(".", r"\.") + "$", 1).alias("file"),
        F.regexp_replace("value", r"\n$", "").alias("value"),
    )
    lines = named.select("file", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_summary_lines(lines: DataFrame) -> DataFrame:
    """(file, kind, key, count) from summary lines; blank lines skipped, the later repeat wins."""
    daily = r"^(\d{4}-\d{2}-\d{2}): (-?\d+)$"
    monthly = r"^(.+)_Total_Count: (-?\d+)$"
    kinds = lines.filter(F.trim("line") != "").select(
        "file",
        "line_no",
        F.when(F.col("line").rlike(daily), F.lit("daily")).when(F.col("line").rlike(monthly), F.lit("monthly")).alias("kind"),
        "line",
    ).filter(F.col("kind").isNotNull())
    is_daily = F.col("kind") == "daily"
    parsed = kinds.select(
        "file",
        "kind",
        "line_no",
        F.when(is_daily, F.regexp_extract("line", daily, 1)).otherwise(F.regexp_extract("line", monthly, 1)).alias("key"),
        F.when(is_daily, F.regexp_extract("line", daily, 2)).otherwise(F.regexp_extract("line", monthly, 2)).cast("bigint").alias("count"),
    )
    return parsed.groupBy("file", "kind", "key").agg(F.max_by("count", "line_no").alias("count"))


def summary_text_read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Existing summary files loaded back into daily counts and monthly totals."""
    return parse_summary_lines(read_summary_lines(spark, out_dir))

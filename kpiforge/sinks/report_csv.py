"""Wide reports published as CSV under display labels, and read back in long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sinks.files import publish_single_file


def report_export(
    spark: SparkSession,
    report: DataFrame,
    layout: Sequence[tuple[str, str]],
    staging_dir: str,
    target_file: str,
    order_by: str | None = None,
) -> str:
    """Publish ``report`` as one CSV file with columns in ``layout`` order under display labels.

    ``layout`` is a list of (column, label). A report has one row per day, so a
    single sorted output partition is small by construction. Cell text is written
    as is, surrounding spaces included; NULL is an empty cell.
    """
    labelled = report.select(*[F.col(c).alias(label) for c, label in layout])
    if order_by is not None:
        labelled = labelled.orderBy(F.col(dict(layout)[order_by]))
    (
        labelled.coalesce(1)
        .write.mode("error")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(staging_dir)
    )
    publish_single_file(spark, staging_dir, target_file)
    return target_file


def report_read(spark: SparkSession, path: str, key_label: str = "Date") -> DataFrame:
    """(day, metric, value) rows of a published report.

    The key cell is trimmed and read as yyyy-MM-dd; every other header label is a
    metric and its cell an integer, NULL when empty.
    """
    wide = spark.read.option("header", True).option("inferSchema", False).csv(path)
    metrics = [c for c in wide.columns if c != key_label]
    keyed = wide.select(
        F.try_to_timestamp(F.trim(F.col(f"`{key_label}`")), F.lit("yyyy-MM-dd")).cast("date").alias("day"),
        *[F.col(f"`{m}`").alias(m) for m in metrics],
    )
    long = keyed.unpivot(["day"], metrics, "metric", "raw")
    return long.select("day", "metric", F.trim("raw").try_cast("bigint").alias("value"))

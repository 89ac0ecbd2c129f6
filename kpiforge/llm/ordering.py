"""Places of rows in ordered groups, for groups of any size.

Rows are dealt out by ranges of group and order together, so a large group spans many tasks.
Counts per task then give the place at which each task's part of a group begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared work folder and read again, so that they are worked out once."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's ``total`` of rows.

    Nulls come first. ``group`` holds no nulls. Rows that are equal in ``order`` are placed in any order.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    parts = stored(dealt.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), "ordered")
    whole = Window.partitionBy(group)
    counts = (
        parts.groupBy(group, "__part")
        .agg(F.count("*").alias("__count"), F.min("__row").alias("__first"))
        .withColumn("total", F.sum("__count").over(whole))
        .withColumn("__start", F.sum("__count").over(whole.orderBy("__part")) - F.col("__count") - F.col("__first"))
        .select(group, "__part", "total", "__start")
    )
    return (
        parts.join(counts, [group, "__part"])
        .withColumn("place", F.col("__row") + F.col("__start"))
        .drop("__part", "__row", "__start")
    )

"""Shards of near equal size by histogram sort.

Documents are ordered by a key of text hash and id hash, so equal texts are neighbours. A
histogram gives the exact bytes and rows below evenly spaced keys; only the bins that hold a
splitter are divided again, until each splitter is within the tolerance. The rows then move
once, to many small ranges, whose counts also give every row its place in its shard.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import new_work_dir
from kpiforge.sources.tables import read_table

KEY_BITS, FIRST_BITS, MORE_BITS = 62, 14, 8


def find_splitters(keys: DataFrame, ranges: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys that cut ``keys`` (key, size) into ranges of near equal bytes, and the rows below each.

    The driver holds a round's histogram: 2**14 bins at first, then 2**8 per open splitter.
    """
    shift = KEY_BITS - FIRST_BITS
    found: dict[int, tuple[int, int]] = {}
    opened: dict[int, tuple[int, int]] = {}  # bin that holds a splitter -> bytes and rows below the bin
    total = 0
    while True:
        rows = keys
        if opened:
            rows = keys.where(F.shiftright("key", shift + MORE_BITS).isin(list(opened)))
        bins = sorted(rows.groupBy(F.shiftright("key", shift).alias("bin")).agg(F.sum("size"), F.count("*")).collect())
        if not total:
            total = sum(size for _, size, _ in bins)
            if not total:
                return []
        edges, parent, size_below, rows_below = [], None, 0, 0
        for number, size, count in bins:
            if opened and number >> MORE_BITS != parent:
                parent = number >> MORE_BITS
                size_below, rows_below = opened[parent]
            edges.append((size_below, rows_below, number, size, count))
            size_below, rows_below = size_below + size, rows_below + count
        opened, starts = {}, [edge[0] for edge in edges]
        for k in range(1, ranges):
            if k in found:
                continue
            goal = total * k / ranges
            below, count_below, number, size, count = edges[bisect_right(starts, goal) - 1]
            if goal - below <= tolerance * total / ranges or shift == 0:
                found[k] = (number << shift, count_below)
            elif below + size - goal <= tolerance * total / ranges:
                found[k] = ((number + 1) << shift, count_below + count)
            else:
                opened[number] = (below, count_below)
        if not opened:
            return [found[k] for k in range(1, ranges)]
        shift -= MORE_BITS


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place, from 0) per row.

    A row's size is its text's bytes and 1; a null text has none. Shards differ by the
    tolerance (of a range, of which each shard has several) and the size of one text.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    key = F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1)), 31).bitwiseOR(
        F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 31) - 1))
    )
    docs.select(
        "doc_id", key.alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    per_shard = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    splitters = find_splitters(rows.select("key", "size"), shards * per_shard, tolerance)
    bounds = np.array([bound for bound, _ in splitters], dtype=np.int64)
    below = [0, *(count for _, count in splitters)]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right"))

    firsts = F.array(*[F.lit(count - below[k - k % per_shard]).cast("long") for k, count in enumerate(below)])
    place = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32"))
    return (
        rows.withColumn("range", range_of("key"))
        .withColumn("slot", F.get(firsts, F.col("range")) + place - 1)
        .withColumn("shard", F.floor(F.col("range") / per_shard).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 8).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )

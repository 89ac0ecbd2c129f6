"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep every row not outranked by a strictly newer version of its key.

    All rows tied at the greatest version survive, repeats included. A row with a
    NULL version always survives and never removes another row; a row with a NULL
    key has no rivals and survives too.

    The greatest version per key is a partial (map-side combined) aggregate. Rows are joined to
    it by key and version together, so the versions of a key with a large share of all rows are
    dealt to many tasks, and adaptive execution can split what is left of a large one.
    """
    greatest = df.filter(F.col(version).isNotNull()).groupBy(*keys).agg(F.max(version).alias(version))
    joined = df.join(greatest.withColumn("_greatest", F.lit(True)), [*keys, version], "left")
    alone = reduce(lambda a, b: a | b, [F.col(column).isNull() for column in (version, *keys)])
    return joined.filter(alone | F.col("_greatest")).select(*df.columns)


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose rows equal in ``keys`` are copies."""
    return df.dropDuplicates(list(keys))


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: str = "first",
) -> DataFrame:
    """One row per key: the first (or last) row by ``order``.

    Uses ``min_by``/``max_by`` over a struct of the other columns, which aggregates
    partially before the shuffle, so a key with many rows never gathers them in one
    place.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*values)
    ordering = F.struct(*order)
    chosen = F.min_by(packed, ordering) if keep == "first" else F.max_by(packed, ordering)
    return df.groupBy(*keys).agg(chosen.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])

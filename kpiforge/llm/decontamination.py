"""Benchmark decontamination by winnowed fingerprints.

Of every ``WINDOW - GRAM + 1`` neighbouring word grams the one of least hash is a
fingerprint, so a document and a benchmark item that share ``WINDOW`` words share a
fingerprint. Hits are extended to all windows around them and compared word by word. Items
shorter than a window count as one window of their own length. Null texts have no words.

The benchmark is the query set: it is read in blocks of bounded size, and every block is
compared with all documents in the same scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.hashing import WordHashes, covered, run_hashes, words_of
from kpiforge.sources.tables import read_table

WINDOW, GRAM = 10, 5

#: Characters of benchmark text in one block, which bounds what a worker holds.
BLOCK_CHARS = 8_000_000

HITS = "struct<n_words:bigint,starts:array<int>,lengths:array<int>,items:array<string>>"


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Places of the winnowed grams among a text's word hashes."""
    grams = run_hashes(hashes, GRAM)
    width = WINDOW - GRAM + 1
    if len(grams) < width:
        return np.empty(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class ItemIndex:
    """Fingerprints and windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]]):
        hashes = WordHashes()
        self.windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        marks, short = [np.empty(0, dtype=np.uint64)], defaultdict(list)
        for item, text in items:
            words = words_of(text)
            size = min(WINDOW, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                self.windows[tuple(words[start : start + size])].add(item)
            values = hashes.of(words)
            if size == WINDOW:
                marks.append(run_hashes(values, GRAM)[fingerprints(values)])
            elif size:
                short[size].append(run_hashes(values, size))
        self.marks = np.unique(np.concatenate(marks))
        self.short = {size: np.unique(np.concatenate(found)) for size, found in short.items()}

    def find(self, words: list[bytes], hashes: np.ndarray) -> list[tuple[int, int, set[str]]]:
        """Start, length and items of every window that occurs among the words."""
        places = fingerprints(hashes)
        hits = places[member(run_hashes(hashes, GRAM)[places], self.marks)]
        around = (hits[:, None] + np.arange(GRAM - WINDOW, 1)).ravel()
        starts = [(int(s), WINDOW) for s in np.unique(around[(around >= 0) & (around <= len(words) - WINDOW)])]
        for size, values in self.short.items():
            starts += [(int(s), size) for s in np.flatnonzero(member(run_hashes(hashes, size), values))]
        found = ((start, size, self.windows.get(tuple(words[start : start + size]))) for start, size in starts)
        return [hit for hit in found if hit[2]]


def member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append((item or "", text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_items(text: Column, block: list[tuple[str, str]], spark: SparkSession) -> Column:
    """The spans of a text column that occur in a block's items, and those items."""
    shared = spark.sparkContext.broadcast(block)

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index, hashes = ItemIndex(shared.value), WordHashes()
        for texts in batches:
            rows = []
            for value in texts:
                words = words_of(value)
                found = index.find(words, hashes.of(words))
                items = sorted(set().union(*(items for _, _, items in found)))
                rows.append((len(words), [s for s, _, _ in found], [n for _, n, _ in found], items))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "lengths", "items"])

    return hits(text)


def count_hit_words(starts: Column, lengths: Column, sizes: Column) -> Column:
    """Words in any of a row's spans."""

    @F.pandas_udf("bigint")
    def hit_words(starts: pd.Series, lengths: pd.Series, sizes: pd.Series) -> pd.Series:
        rows = zip(starts, lengths, sizes)
        return pd.Series([covered(np.asarray(s, int), np.asarray(n, int), size) if len(s) else 0 for s, n, size in rows])

    return hit_words(starts, lengths, sizes)


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words in shared windows), the sorted ``items`` and ``contaminated``."""
    spark = docs.sparkSession
    blocks = [find_items(F.col("text"), block, spark) for block in item_blocks(benchmark)]
    names = [f"__hits_{k}" for k in range(len(blocks))]
    merged = lambda field: F.flatten(F.array(*[F.col(name)[field] for name in names]))
    return (
        docs.withColumns(dict(zip(names, blocks)))
        .withColumn("n_words", F.col(names[0])["n_words"])
        .withColumn("n_hit", count_hit_words(merged("starts"), merged("lengths"), F.col("n_words")))
        .withColumn("items", F.array_sort(F.array_distinct(merged("items"))))
        .withColumn("contaminated", F.col("n_hit") > 0)
        .drop(*names)
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words and items it shares with the benchmark."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_contaminated(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )

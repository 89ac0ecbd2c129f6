"""Ranked lexical search: the best documents for each of a set of queries.

Documents are restricted to the terms of the queries. Tasks put them into trees, a bounded
number at a time: terms are ordered by document frequency, rarest first, so documents that
begin with the same terms share a path. Every node keeps, per term, the most occurrences in
one document below it, and the least length norm. These bound the score of all documents
below a node, so a query's depth-first search passes over the subtrees that cannot reach its
best documents so far. The best of all tasks are then ranked together.

Queries are taken in blocks of bounded size, which bounds what is broadcast; each block is
compared with all documents. The score is exact integer arithmetic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.hashing import words_of
from kpiforge.llm.ordering import stored
from kpiforge.session import new_work_dir
from kpiforge.sources.tables import read_table

#: Characters and different terms of the queries in one block.
BLOCK_CHARS, BLOCK_TERMS = 2_000_000, 20_000

#: Documents and terms in one tree, its levels, documents below a leaf, and numbers held for all its leaves.
TREE_DOCS, TREE_TERMS, TREE_LEVELS, LEAF_DOCS, TREE_BOUNDS = 20_000, 4_000_000, 200, 32, 4_000_000

#: Stands for a null document id inside a tree.
NO_ID = -(1 << 63)

SCALE = 1_000_000_000


@dataclass
class Queries:
    """A block of queries: their ids and terms, as numbers in the block's vocabulary."""

    ids: list = field(default_factory=list)
    terms: list[dict[int, int]] = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def add(self, item, text: str | None) -> None:
        numbers = (self.vocabulary.setdefault(term, len(self.vocabulary)) for term in words_of(text))
        self.terms.append(Counter(numbers))
        self.ids.append(item)


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    block, size = Queries(), 0
    for item, text in items.toLocalIterator():
        block.add(item, text)
        size += len(text or "") + 1
        if size >= BLOCK_CHARS or len(block.vocabulary) >= BLOCK_TERMS:
            yield block
            block, size = Queries(), 0
    if block.ids:
        yield block


def restricted_terms(docs: DataFrame, vocabulary) -> DataFrame:
    """``doc_id``, number of terms ``n`` and the counts of the vocabulary's terms, for texts with a term."""

    def restrict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = vocabulary.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                if words:
                    found = [(numbers[term], count) for term, count in Counter(words).items() if term in numbers]
                    rows.append((doc, len(words), [t for t, _ in found], [c for _, c in found]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    known = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    return known.mapInPandas(restrict, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def impact(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score: grows with its count, falls with the length norm."""
    return SCALE * counts // (1000 * counts + 12 * norms)


class TermTree:
    """Documents in the order of their terms' ranks; nodes are ranges of documents that begin alike.

    ``lengths`` says how many of ``ranks`` and ``counts`` belong to each of ``docs``.
    """

    def __init__(self, docs: np.ndarray, norms: np.ndarray, lengths: np.ndarray, ranks: np.ndarray, counts: np.ndarray, size: int):
        owner = np.repeat(np.arange(len(docs)), lengths)
        order = np.argsort(owner * size + ranks)
        ranks, counts = ranks[order], counts[order]
        ends = np.cumsum(lengths)
        raw = ranks.astype(">u4").tobytes()
        paths = [raw[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), lengths.tolist())]
        order = sorted(range(len(docs)), key=paths.__getitem__)
        self.paths = [paths[i] for i in order]
        self.docs, self.norms = docs[order], norms[order]
        lengths, starts = lengths[order], (ends - lengths)[order]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        moved = np.arange(self.starts[-1]) + np.repeat(starts - self.starts[:-1], lengths)
        self.ranks = ranks[moved]
        self.counts = counts[moved]
        self.impacts = impact(self.counts, np.repeat(self.norms, lengths))
        self.least = max(LEAF_DOCS, len(docs) * size // TREE_BOUNDS)
        self.size = size
        self.nodes: list[tuple[int, int, list[int]]] = []  # first and last document, and the children
        self.most: list[np.ndarray] = []
        self.norm: list[int] = []
        self.first: list[int] = []
        self.root = self.grow(0, len(docs), 0)
        self.bounds = impact(np.stack(self.most).astype(np.int64), np.array(self.norm)[:, None])

    def grow(self, start: int, end: int, depth: int) -> int:
        """Add the node of the documents from start to end, whose paths agree in ``depth`` bytes."""
        children = []
        if end - start > self.least and self.paths[start] != self.paths[end - 1] and depth < 4 * TREE_LEVELS:
            low, high = self.paths[start], self.paths[end - 1]
            while low[depth : depth + 4] == high[depth : depth + 4]:
                depth += 4
            heads = [path[depth : depth + 4] for path in self.paths[start:end]]
            edges = [0, *(i for i in range(1, len(heads)) if heads[i] != heads[i - 1]), len(heads)]
            begin = 0
            for left, right in zip(edges, edges[1:]):
                if right - left > self.least:  # small neighbours are kept together
                    if left > begin:
                        children.append(self.add(start + begin, start + left, []))
                    children.append(self.grow(start + left, start + right, depth + 4))
                    begin = right
                elif right - begin > self.least:
                    children.append(self.add(start + begin, start + right, []))
                    begin = right
            if begin < len(heads):
                children.append(self.add(start + begin, end, []))
        return self.add(start, end, children)

    def add(self, start: int, end: int, children: list[int]) -> int:
        if children:
            most = np.maximum.reduce([self.most[child] for child in children])
        else:
            most = np.zeros(self.size, dtype=np.int32)
            span = slice(self.starts[start], self.starts[end])
            np.maximum.at(most, self.ranks[span], self.counts[span])
        self.most.append(most)
        self.norm.append(int(self.norms[start:end].min()))
        self.first.append(int(self.docs[start:end].min()))
        self.nodes.append((start, end, children))
        return len(self.nodes) - 1

    def best(self, weights: dict[int, int], limit: int) -> list[tuple[int, int]]:
        """The ``limit`` best documents as (score, -doc_id); of equal scores the lower id is better."""
        terms = np.fromiter(weights, dtype=np.int64)
        factor = np.fromiter(weights.values(), dtype=np.int64)
        table = np.zeros(self.size, dtype=np.int64)
        table[terms] = factor
        bounds = self.bounds[:, terms] @ factor
        found: list[tuple[int, int]] = []
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            reach = (int(bounds[node]), -self.first[node])
            if reach[0] <= 0 or len(found) == limit and reach <= found[-1]:
                continue
            start, end, children = self.nodes[node]
            if children:
                waiting += sorted(children, key=bounds.__getitem__)
                continue
            span = slice(self.starts[start], self.starts[end])
            sums = np.concatenate([[0], np.cumsum(table[self.ranks[span]] * self.impacts[span])])
            scores = sums[self.starts[start + 1 : end + 1] - self.starts[start]] - sums[self.starts[start:end] - self.starts[start]]
            least = max(1, found[-1][0] if len(found) == limit else 1)
            hits = np.flatnonzero(scores >= least)
            if len(hits):
                found += zip(scores[hits].tolist(), (-self.docs[start:end][hits]).tolist())
                found = sorted(found, reverse=True)[:limit]
        return found


def trees(batches: Iterator[pd.DataFrame], ranks: np.ndarray) -> Iterator[TermTree]:
    """Trees over the documents of a task."""
    held, docs, terms = [], 0, 0

    def tree() -> TermTree:
        joined = lambda name: np.concatenate([values for part in held for values in part[name]]).astype(np.int64)
        single = lambda name: np.concatenate([part[name].to_numpy() for part in held])
        lengths = np.array([len(values) for part in held for values in part["terms"]])
        return TermTree(single("doc_id"), single("norm"), lengths, ranks[joined("terms")], joined("counts"), len(ranks))

    for batch in batches:
        for start in range(0, len(batch), 1_000):
            part = batch.iloc[start : start + 1_000]
            held.append(part)
            docs, terms = docs + len(part), terms + int(part["terms"].map(len).sum())
            if docs >= TREE_DOCS or terms >= TREE_TERMS:
                yield tree()
                held, docs, terms = [], 0, 0
    if held:
        yield tree()


def search_block(docs: DataFrame, block: Queries, first: int, limit: int, path: str) -> None:
    """Write the ``limit`` best documents of every tree for each query of the block; ``first`` is its first query's number."""
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(block.vocabulary)
    rows = stored(restricted_terms(docs, vocabulary), "terms")
    total, length = rows.agg(F.count("*"), F.sum("n")).first()
    held = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per term of the block
    frequency = [held.get(term, 0) for term in range(len(block.vocabulary))]
    ranks = np.empty(len(frequency), dtype=np.int64)
    ranks[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * count + 1))) for count in frequency]
    queries = [{int(ranks[term]): weights[term] * times for term, times in terms.items()} for terms in block.terms]
    known = context.broadcast((queries, ranks))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, ranks = known.value
        for tree in trees(batches, ranks):
            hits = [(first + k, -doc, score) for k, query in enumerate(queries) if query for score, doc in tree.best(query, limit)]
            yield pd.DataFrame(hits, columns=["query", "doc_id", "score"])

    norms = F.expr(f"75 + (25 * n * {total}) div {length or 1}").alias("norm")
    rows.where("size(terms) > 0").select("doc_id", norms, "terms", "counts").mapInPandas(
        search, "query bigint, doc_id bigint, score bigint"
    ).write.parquet(path)
    vocabulary.destroy()
    known.destroy()


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """The best documents for each row of ``items`` (item_id, text): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. Equal scores are
    ranked by ``doc_id``, null first. Only scores above 0 count, so items and documents without
    terms, nulls among them, have no rows. Repeated rows count each for itself.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "search")
    first = 0
    for number, block in enumerate(query_blocks(items.select("item_id", "text"))):
        search_block(docs, block, first, limit, f"{folder}/hits/block={number}")
        spark.createDataFrame(list(enumerate(block.ids, first)), names_schema(items)).write.parquet(f"{folder}/items/block={number}")
        first += len(block.ids)
    if not first:
        return spark.createDataFrame([], f"{names_schema(items).partition(', ')[2]}, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = spark.read.parquet(f"{folder}/hits").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return best.join(spark.read.parquet(f"{folder}/items"), "query").select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
    )


def names_schema(items: DataFrame) -> str:
    return f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}"


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

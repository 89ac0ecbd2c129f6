"""Merkle manifest of a dataset: one root for all rows, and a proof for each of them.

Rows are the leaves of one tree per source, and the sources' roots are the leaves of a last
tree. Every ``FANOUT`` neighbouring nodes become the hash of their digests until one is left.

A tree is cut into aligned blocks of ``BLOCK`` leaves, each folded by itself. Then the blocks
find the nodes above them by a butterfly exchange: in each round, groups of ``FANOUT``
neighbouring subtrees swap their roots, block by block at the same lane of each subtree, and
every block hashes the parent itself. After the last round each block has all upper siblings
of its leaves, and nothing has to be sent down the tree. The blocks of a last, smaller subtree
also stand in for the lanes that it lacks.

A proof is a list of steps from the leaf upwards: the digests ``before`` and ``after`` the own
one in its run, as joined text. A tree of one leaf has that leaf as its root and no steps.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.ordering import stored, with_places
from kpiforge.sources.tables import read_table

FANOUT = 16
BLOCK = FANOUT**2
STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """Hash of a row's fields: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    coded = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*coded), 256)


def joined(nodes: Column, start: Column, count: Column) -> Column:
    return F.array_join(F.slice(nodes, start + 1, count), "")


def parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(joined(nodes, run * FANOUT, F.lit(FANOUT)), 256))


def step(nodes: Column, place: Column) -> Column:
    """The siblings of the node at ``place`` of the list ``nodes``, whose runs start at multiples of the fanout."""
    own = place % FANOUT
    return F.struct(
        joined(nodes, place - own, own).alias("before"), joined(nodes, place + 1, FANOUT - 1 - own).alias("after")
    )


def fold_blocks(leaves: DataFrame, order: list[str]) -> DataFrame:
    """The blocks of each ``tree`` of ``leaves``: the digests, the other columns as ``rows``, and the block's ``root``."""
    others = [name for name in leaves.columns if name not in ("tree", "leaf")]
    item = F.struct("place", "leaf", F.struct(*others).alias("row"))
    blocks = (
        with_places(leaves, "tree", order)
        .groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .select("tree", "total", "block", F.col("items.leaf").alias("leaves"), F.col("items.row").alias("rows"))
        .withColumn("parents", F.when(F.col("total") > 1, parents(F.col("leaves"))).otherwise(F.col("leaves")))
        .withColumn("root", F.when(F.col("total") > FANOUT, parents(F.col("parents"))).otherwise(F.col("parents"))[0])
    )
    return stored(blocks, "blocks")


def exchange_roots(blocks: DataFrame) -> DataFrame:
    """For each block, the ``root`` of its tree and the ``steps`` from the block's own root to it."""
    most = blocks.agg(F.max("total")).first()[0] or 0
    tops = blocks.select("tree", "total", "block", "root", F.array().cast(STEPS).alias("steps"))
    size = 1  # blocks in a subtree
    while size * BLOCK < most:
        whole = F.col("total") <= size * BLOCK  # this tree is folded already
        lane, subtree = F.col("block") % size, F.floor(F.col("block") / size)
        filled = F.least(F.lit(size), F.ceil(F.col("total") / BLOCK) - subtree * size)
        lanes = F.sequence(lane, F.lit(size - 1).cast("long"), F.when(whole, size).otherwise(filled).cast("long"))
        member = F.when(F.col("lane") == lane, F.struct("block", "steps"))
        met = (
            tops.withColumn("lane", F.explode(lanes))
            .groupBy("tree", "total", F.floor(subtree / FANOUT).alias("group"), "lane")
            .agg(F.sort_array(F.collect_list(F.struct((subtree % FANOUT).cast("int").alias("at"), "root", member.alias("member")))).alias("met"))
            .select("tree", "total", F.col("met.root").alias("roots"), F.explode("met").alias("own"))
            .where("own.member IS NOT NULL")
        )
        siblings = step(F.col("roots"), F.col("own.at"))
        tops = met.select(
            "tree",
            "total",
            "own.member.block",
            F.when(whole, F.col("own.root")).otherwise(F.sha2(F.array_join("roots", ""), 256)).alias("root"),
            F.when(whole, F.col("own.member.steps")).otherwise(F.concat("own.member.steps", F.array(siblings))).alias("steps"),
        )
        size *= FANOUT
    return tops


def prove_rows(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """Each leaf with its row's columns, those of ``tops`` for its block, and the whole proof in ``steps``."""
    low = lambda at: F.when(F.col("total") > FANOUT, F.array(step(F.col("leaves"), at), step(F.col("parents"), F.floor(at / FANOUT).cast("int")))).when(
        F.col("total") > 1, F.array(step(F.col("leaves"), at))
    )
    leaf = lambda row, at: F.struct(row.alias("row"), F.get("leaves", at).alias("leaf"), low(at).alias("low"))
    more = [name for name in tops.columns if name not in ("tree", "total", "block", "steps")]
    return (
        blocks.drop("root", "total")
        .join(tops, ["tree", "block"])
        .select(*more, "steps", F.explode(F.transform("rows", leaf)).alias("own"))
        .select("own.row.*", "own.leaf", *more, F.concat(F.coalesce("own.low", F.array().cast(STEPS)), "steps").alias("steps"))
    )


def build_manifest(rows: DataFrame, source: Column, leaf: Column, order: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all rows with ``leaf``, ``subroot`` (of the source), ``root`` and the proof in ``steps``.

    Leaves ascend by ``order`` within a source, sources as UTF-8 text; nulls come first. Rows
    equal in ``order`` ascend by digest. Each row is a leaf, repeated ones too. An empty table
    gives an empty manifest. Columns of ``keep`` may have any names but those added here.
    """
    tree = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias("tree")
    leaves = stored(rows.select(tree, leaf.alias("leaf"), F.col(order).alias("order"), F.struct(*keep).alias("kept")), "leaves")
    blocks = fold_blocks(leaves, ["order", "leaf"])
    tops = stored(exchange_roots(blocks), "tops")
    subroots = tops.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("leaf"))
    source_blocks = fold_blocks(subroots, ["source"])
    sources = prove_rows(source_blocks, exchange_roots(source_blocks)).select(
        F.col("source").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("steps").alias("last_steps")
    )
    proven = tops.drop("root").join(sources, "tree").withColumn("steps", F.concat("steps", "last_steps")).drop("last_steps")
    return prove_rows(blocks, proven).select("kept.*", "leaf", "subroot", "root", "steps")


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """Hash of all siblings of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, held against a copy in which a fifth of the texts is lower-cased."""
    docs = read_table(spark, tables_dir, "documents")
    leaf = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = F.when(altered, leaf(F.translate("text", ascii_uppercase, ascii_lowercase)))
    manifest = build_manifest(docs.withColumn("found", found), F.col("source"), leaf(F.col("text")), "doc_id", ["doc_id", "found"])
    folded = fold_proof(F.coalesce("found", "leaf"), F.col("steps"))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

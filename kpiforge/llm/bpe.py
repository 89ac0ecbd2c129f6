"""Byte-level BPE encoding and decoding with a rank queue for merges.

A merge takes the adjacent pair of lowest rank, leftmost first. Waiting pairs lie in one
bucket per rank, and a two-level bitmap finds the lowest filled bucket, so a piece of n
bytes costs about n steps however long it is. Null text encodes like empty text: no ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from kpiforge.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces up to this many characters are remembered, and about so many of them.
CACHED_CHARS, CACHED_PIECES = 40, 200_000

#: Texts that are encoded and handed on together.
BATCH_TEXTS = 500

#: Characters of the texts whose new pieces share one queue.
GROUP_CHARS = 1 << 17


class RankQueue:
    """Positions by merge rank; a bit per rank and a bit per 256 ranks mark filled buckets."""

    def __init__(self):
        self.top = 0
        self.leaves: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(position)
            return
        self.buckets[rank] = [position]
        leaf = rank >> 8
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
        self.top |= 1 << leaf

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and all its positions in order."""
        leaf = (self.top & -self.top).bit_length() - 1
        low = self.leaves[leaf] & -self.leaves[leaf]
        rank = leaf << 8 | (low.bit_length() - 1)
        self.leaves[leaf] ^= low
        if not self.leaves[leaf]:
            self.top ^= 1 << leaf
        return rank, sorted(self.buckets.pop(rank))


class Codec:
    """Encoder and decoder for one table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.seen: dict[str, bytes] = {}  # ids as 32-bit integers

    def encode_texts(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self.encode_group(group)
                group, size = [], 0
        yield from self.encode_group(group)

    def encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.seen) >= CACHED_PIECES:
            self.seen.clear()
        seen = self.seen
        split = [self.pieces.findall(text) for text in texts]
        new = list(set().union(*split).difference(seen))
        found = self.encode_pieces([piece.encode() for piece in new])
        seen.update((piece, np.array(ids, dtype=np.int32).tobytes()) for piece, ids in zip(new, found))
        for pieces in split:
            yield np.frombuffer(b"".join(map(seen.__getitem__, pieces)), dtype=np.int32)
        for piece in new:
            if len(piece) > CACHED_CHARS:
                del seen[piece]

    def encode_piece(self, piece: bytes) -> list[int]:
        return self.encode_pieces([piece])[0]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece. Pieces lie side by side in one queue and never merge with each other."""
        ranks = self.ranks
        whole = [ranks.get(piece) for piece in pieces]
        split = [piece for piece, rank in zip(pieces, whole) if rank is None]
        text = b"".join(split)
        ends = list(accumulate(map(len, split)))
        first = bytearray(len(text) + 1)  # marks where a piece starts, and the end
        for start in (0, *ends):
            first[start] = 1
        end = list(range(1, len(text) + 2))  # the token that starts at i ends before end[i]
        before = list(range(-1, len(text)))
        waiting: list[int | None] = [None] * (len(text) + 1)
        queue = RankQueue()
        push, find = queue.push, ranks.get
        for i in range(len(text) - 1):
            if not first[i + 1] and (rank := find(text[i : i + 2])) is not None:
                waiting[i] = rank
                push(rank, i)
        while queue.top:
            rank, places = queue.pop()
            for at, i in enumerate(places, start=1):
                if waiting[i] != rank:
                    continue  # one of the pair's tokens has merged meanwhile
                gone = end[i]
                end[i] = after = end[gone]
                waiting[gone] = None
                before[after] = i
                least = rank
                waiting[i] = new = None if first[after] else find(text[i : end[after]])
                if new is not None:
                    push(new, i)
                    least = min(least, new)
                if not first[i]:
                    left = before[i]
                    waiting[left] = new = find(text[left:after])
                    if new is not None:
                        push(new, left)
                        least = min(least, new)
                if least < rank:  # a lower rank has come up, which goes first
                    for place in places[at:]:
                        push(rank, place)
                    break
        found, i = [], 0
        stops = iter(ends)
        for rank in whole:
            if rank is not None:
                found.append([rank])
                continue
            stop, ids = next(stops), []
            while i < stop:
                ids.append(ranks[text[i : end[i]]])
                i = end[i]
            found.append(ids)
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """The codec for the content of a rank file: a base64 token and its rank per line."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return Codec({base64.b64decode(token): int(rank) for token, rank in lines})


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text column."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(list(codec(rank_file).encode_texts(text or "" for text in texts)), dtype=object)

    return ids(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for; null ids give no bytes."""

    @F.pandas_udf("binary")
    def content(rows: pd.Series) -> pd.Series:
        decoder = codec(rank_file)
        return pd.Series([b"" if row is None else decoder.decode(row) for row in rows], dtype=object)

    return content(ids)


CODED = StructType().add("token_ids", ArrayType(IntegerType())).add("decoded", BinaryType())


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Documents with ``token_ids`` and the ``decoded`` bytes, which equal the text's.

    Columns of these names are replaced.
    """
    rank_file = read_ranks(rank_path or default_ranks())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                ids = list(known.encode_texts(text or "" for text in part["text"].to_pylist()))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                added = [pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(map(known.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "token_ids", "decoded"])

    rows = docs.drop("token_ids", "decoded")
    return rows.mapInArrow(code, StructType([*rows.schema, *CODED]))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    return encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

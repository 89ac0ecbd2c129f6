"""Token counts from a tokenizer compiled to a deterministic transducer.

Reading one more byte of a piece changes how many tokens the piece has so far; transitions
carry that change. A state holds what later bytes can depend on: the end of the piece that
may still grow into a token, with the last token and the count at each place in it. States
are made when first reached and kept by the worker.

Long texts are read in chunks. A chunk's map says how it carries a text on: what it adds to
the piece left open before it, its count, and the piece that it leaves open. Maps combine in
any grouping, here in pairs. A null text has no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.bpe import CACHED_CHARS, CACHED_PIECES, SPLIT_PATTERN
from kpiforge.sources.tables import read_table

CHUNK = 1 << 16
CACHED_STATES = 300_000

#: Before a space that follows something else, a new piece starts whatever stands around.
CUT = regex.compile(r"(?<=\S)(?= )")

ChunkMap = tuple[str, int | None, str]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Transducer:
    """Counts the tokens of a piece byte by byte; ids must follow the order of merges."""

    def __init__(self, vocabulary: dict[bytes, int], merges: Iterable[tuple[bytes, bytes]]):
        self.tokens = vocabulary
        self.growing = {token[:end] for token in vocabulary for end in range(1, len(token))}
        self.merged = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in merges}
        self.parts = {token: pair for pair, token in self.merged.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = (b"", ((None, 0),))
        self.states, self.numbers, self.moves = [start], {start: 0}, [{}]

    def follows(self, before: int | None, token: int) -> bool:
        """Whether two tokens can stand side by side without merging otherwise."""
        if before is None:
            return True
        found = self.pairs.get((before, token))
        if found is None:
            if len(self.pairs) >= CACHED_STATES:
                self.pairs.clear()
            found = self.pairs[before, token] = self.stay_apart(before, token)
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first: none of the neighbours at the border may have merged sooner."""
        undone = len(self.tokens) + 256
        while self.merged.get((left, right), undone) >= undone:
            if max(left, right) not in self.parts:
                return True
            if left > right:
                undone, left = left, self.parts[left][1]
            else:  # at equal rank the left one merges first
                undone, right = right + 1, self.parts[right][0]
        return False

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        tail, history = self.states[state]
        tail += bytes([byte])
        for start, (before, count) in enumerate(history):
            token = self.tokens.get(tail[start:])
            if token is not None and self.follows(before, token):
                break
        change = count + 1
        keep = next((k for k in range(len(tail)) if tail[k:] in self.growing), len(tail))
        places = (*history, (token, change))[keep:]
        following = (tail[keep:], tuple((last, number - change) for last, number in places))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
            self.moves.append({})
        self.moves[state][byte] = number, change
        return number, change

    def count(self, piece: bytes) -> int:
        if len(self.states) >= CACHED_STATES:
            self.reset()
        state = total = 0
        for byte in piece:
            state, change = self.moves[state].get(byte) or self.move(state, byte)
            total += change
        return total


class Counter:
    """Token counts of texts for the content of a byte-level tokenizer file."""

    def __init__(self, content: str):
        data, letters = json.loads(content), byte_letters()
        special = [token["content"] for token in data["added_tokens"]]
        vocabulary = {
            bytes(letters[letter] for letter in token): number
            for token, number in data["model"]["vocab"].items()
            if token not in special
        }
        merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in data["model"]["merges"])
        self.transducer = Transducer(vocabulary, ([bytes(letters[letter] for letter in part) for part in pair] for pair in merges))
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.seen: dict[str, int] = {}

    def count_pieces(self, text: str) -> int:
        parts = self.special.split(text)
        total, seen = len(parts) - 1, self.seen
        for part in parts:
            for piece in self.pieces.findall(part):
                found = seen.get(piece)
                if found is None:
                    found = self.transducer.count(piece.encode())
                    if len(piece) <= CACHED_CHARS:
                        if len(seen) >= CACHED_PIECES:
                            seen.clear()
                        seen[piece] = found
                total += found
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        cuts = [cut.start() for cut in CUT.finditer(chunk)]
        if not cuts:
            return chunk, None, ""
        return chunk[: cuts[0]], self.count_pieces(chunk[cuts[0] : cuts[-1]]), chunk[cuts[-1] :]

    def combine(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        head, count, tail = first
        if count is None:
            return head + second[0], second[1], second[2]
        if second[1] is None:
            return head, count, tail + second[0]
        return head, count + self.count_pieces(tail + second[0]) + second[1], second[2]

    def count(self, text: str) -> int:
        if len(text) <= CHUNK:
            return self.count_pieces(text)
        maps = [self.chunk_map(text[start : start + CHUNK]) for start in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.combine(*maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.count_pieces(head) + (count or 0) + self.count_pieces(tail)


@lru_cache(maxsize=2)
def counter(content: str) -> Counter:
    return Counter(content)


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column."""
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()

    @F.pandas_udf("bigint")
    def tokens(texts: pd.Series) -> pd.Series:
        count = counter(content).count
        return pd.Series([count(text or "") for text in texts], dtype="int64")

    return tokens(text)


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)

"""Token ids in Arrow stream files of equal-length sequences.

Documents are dealt out by ascending ``doc_id`` (nulls first, equal ids by text hash). Each
task writes the ids of its documents one after another, cut into sequences of fixed length,
as Arrow record batches of fixed-size lists with a mask; only the last sequence of a file is
padded. A file is uncompressed, so a reader maps it and takes any sequence without a copy.
A second file beside it lists the documents and where they start.

File names are new for every attempt of a task, and a table names the files that count, so
a repeated task leaves no wrong data. Null texts have the end id alone.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.session import new_work_dir
from kpiforge.sources.tables import read_table

SEQUENCE = 2048
FILE_TOKENS = 1 << 23
END_ID = 2

#: Words whose ids a worker remembers, about.
REMEMBERED_WORDS = 1_000_000

#: New words that the tokenizer gets as one text.
JOINED_WORDS = 256

WORD, SPACE = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"\s")

#: Settings of tokenizers that take white space of any length as one space, and then drop it between words.
SPACES_JOINED = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
SPACES_DROPPED = [
    {
        "type": "Split",
        "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]

LISTED = "part int, file string, before bigint, n_tokens bigint"


@lru_cache(maxsize=2)
def load_tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def words_stand_alone(content: str) -> bool:
    """Whether a tokenizer gives a text the ids of its words one after another, white space having none."""
    settings = json.loads(content)
    return (
        settings["normalizer"] == SPACES_JOINED
        and (settings["pre_tokenizer"] or {}).get("pretokenizers") == SPACES_DROPPED
        and not any(settings[name] for name in ("truncation", "padding", "post_processor"))
        and not settings["model"].get("dropout")
        and not any(token["lstrip"] or token["rstrip"] or token["single_word"] or SPACE.search(token["content"]) for token in settings["added_tokens"])
    )


class WordPlaces(dict):
    """Number of each word, by first use."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


def extended(array: np.ndarray, used: int, new: np.ndarray) -> np.ndarray:
    """``array`` with ``new`` after its ``used`` values; it is copied only when it is full, to twice its size."""
    if used + len(new) > len(array):
        array = np.concatenate([array[:used], np.zeros(used + len(new), dtype=array.dtype)])
    array[used : used + len(new)] = new
    return array


class WordIds:
    """Ids of words, each encoded by the tokenizer at its first use."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.places, self.known = WordPlaces(), 0
        self.ids, self.starts = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words, many as one text, since a call costs more than a word; each id's offset tells its word."""
        parts = [words[start : start + JOINED_WORDS] for start in range(0, len(words), JOINED_WORDS)]
        found = self.tokenizer.encode_batch([" ".join(part) for part in parts], add_special_tokens=False)
        for part, one in zip(parts, found):
            ends = np.cumsum(np.fromiter(map(len, part), dtype=np.int64) + 1)
            offsets = np.fromiter((start for start, _ in one.offsets), dtype=np.int64)
            sizes = np.bincount(np.searchsorted(ends, offsets, side="right"), minlength=len(part))
            used = int(self.starts[self.known])
            self.ids = extended(self.ids, used, np.array(one.ids, dtype=np.uint32))
            self.starts = extended(self.starts, self.known + 1, used + np.cumsum(sizes))
            self.known += len(part)

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """Ids of each text and the end id."""
        if len(self.places) > REMEMBERED_WORDS:
            self.forget()
        split = [np.fromiter(map(self.places.__getitem__, WORD.findall(text)), dtype=np.int64) for text in texts]
        if len(self.places) > self.known:
            self.learn(list(islice(reversed(self.places), len(self.places) - self.known))[::-1])
        result = []
        for places in split:
            starts = self.starts[places]
            sizes = self.starts[places + 1] - starts
            ends = np.cumsum(sizes)
            size = int(ends[-1]) if len(ends) else 0
            ids = np.full(size + 1, end_id, dtype=np.uint32)
            ids[:size] = self.ids[np.arange(size) + np.repeat(starts - ends + sizes, sizes)]
            result.append(ids)
        return result


@lru_cache(maxsize=2)
def word_ids(content: str) -> WordIds | None:
    return WordIds(load_tokenizer(content)) if words_stand_alone(content) else None


def encode_texts(content: str, texts: list[str], end_id: int) -> list[np.ndarray]:
    """Ids of each text and the end id, word by word if that gives the same; long batches go to the tokenizer in parts."""
    if known := word_ids(content):
        return known.encode(texts, end_id)
    tokenizer, ids = load_tokenizer(content), []
    for start in range(0, len(texts), 64):
        found = tokenizer.encode_batch_fast(texts[start : start + 64], add_special_tokens=False)
        ids += [np.array([*one.ids, end_id], dtype=np.uint32) for one in found]
    return ids


def write_file(folder: str, docs: list[int | None], ids: list[np.ndarray], sequence: int, wide: bool) -> str:
    """Write the sequences of some documents and their list; returns the file's path."""
    store, path = fs.FileSystem.from_uri(folder)
    name = uuid.uuid4().hex
    tokens = np.concatenate(ids).astype(np.uint32 if wide else np.uint16)
    padded = np.zeros(-(-len(tokens) // sequence) * sequence, dtype=tokens.dtype)
    padded[: len(tokens)] = tokens
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), sequence),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(tokens)), sequence),
    }
    sizes = np.array([len(one) for one in ids], dtype=np.int64)
    index = {"doc_id": pa.array(docs, pa.int64()), "start": pa.array(np.cumsum(sizes) - sizes), "n_tokens": pa.array(sizes)}
    for suffix, table in (("arrow", pa.table(columns)), ("docs.arrow", pa.table(index))):
        with store.open_output_stream(f"{path}/{name}.{suffix}") as out, pa.ipc.new_stream(out, table.schema) as writer:
            writer.write_table(table, max_chunksize=1024 if suffix == "arrow" else None)
    return f"{folder}/{name}"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, sequence: int = SEQUENCE
) -> DataFrame:
    """Write the token files of ``docs`` and return the table of files in document order."""
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    wide = load_tokenizer(content).get_vocab_size() > 1 << 16
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/tokens")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before, names, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pd.DataFrame:
            file = write_file(f"{folder}/tokens", names, ids, sequence, wide)
            return pd.DataFrame([(part, file, before, held)], columns=["part", "file", "before", "n_tokens"])

        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = batch.iloc[start : start + 64]
                new = encode_texts(content, rows["text"].fillna("").tolist(), end_id)
                names += [None if pd.isna(one) else int(one) for one in rows["doc_id"]]
                ids += new
                held += sum(map(len, new))
                if held >= FILE_TOKENS:
                    yield flush()
                    before, names, ids, held = before + held, [], [], 0
        if names:
            yield flush()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [F.col("doc_id"), F.xxhash64("text")]
    dealt = docs.select("doc_id", "text").repartitionByRange(parts, *place).sortWithinPartitions(*place)
    dealt.mapInPandas(write, LISTED).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def open_stream(path: str) -> pa.Table:
    """A token file as a table over the mapped file, or over its bytes in a remote store."""
    store, inner = fs.FileSystem.from_uri(path)
    source = pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner)
    return pa.ipc.open_stream(source).read_all()


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start`` among all ids, ``n_tokens`` and ``ids`` (little-endian, 4 bytes each)."""
    spark = files.sparkSession
    totals = sorted(files.groupBy("part").agg(F.sum("n_tokens")).collect())  # a row per task that wrote
    starts, total = {}, 0
    for part, size in totals:
        starts[part], total = total, total + size

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunks = open_stream(f"{row.file}.arrow")["input_ids"].chunks
                tokens = np.concatenate([chunk.flatten().to_numpy() for chunk in chunks])
                index = open_stream(f"{row.file}.docs.arrow")
                first = starts[row.part] + row.before
                for at in range(0, len(index), 1000):
                    docs = index.slice(at, 1000).to_pydict()
                    spans = list(zip(docs["start"], docs["n_tokens"]))
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array(docs["doc_id"], dtype="Int64"),
                            "start": [first + start for start, _ in spans],
                            "n_tokens": docs["n_tokens"],
                            "ids": [tokens[start : start + size].astype("<u4").tobytes() for start, size in spans],
                        }
                    )

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    folder = new_work_dir(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    files = write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

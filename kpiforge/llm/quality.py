"""Quality rules: base checks and a perplexity band per language.

The language model knows which words follow each other in each language. Spark deals the word
pairs of all texts to buckets by their hash. A bucket holds every text's use of its pairs, so it
tells how many other texts have a pair, and what that adds to the likelihood of each text. The
model is never held in one place, and grows with the corpus.

A pair that no other text has is as likely as its spelling: a modified Kneser-Ney model over
``ORDER`` symbols, which can spell any character. There are at most 64**ORDER of its n-grams,
so it can go to every task.

A null text has no words and fails the base checks. A null language is a language of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.hashing import MULTIPLIER, covered, run_hashes
from kpiforge.session import new_work_dir
from kpiforge.sources.tables import read_table

ORDER, SYMBOL_BITS = 4, 6
REPEAT_WINDOW = 5

#: How many interquartile ranges beyond the quartiles of its language a log perplexity may lie.
BAND_WIDTH = 3.0

#: The band is wider for short texts, whose mean varies more: by this over the root of their characters.
SHORT_TEXT_ROOM = 2.0

WORD = regex.compile(r"[^\x20\x09-\x0D]+")
NOT_SYMBOLS = regex.compile(r"[^#*$%&|<>]+")


#: Parts that the word pairs are dealt to, each for one task; a part has more buckets if there is more text.
PARTS = 64

#: Characters of text whose word pairs make up one bucket of a part, about.
BUCKET_CHARS = 1 << 25

#: Texts of a pair that tell nothing about it: the text itself, and one that may be its copy.
COPIES = 2

#: Words whose pairs a task deals out at once, about.
BLOCK_WORDS = 1 << 20

#: Symbols whose n-grams a task counts at once, about.
COUNTED_SYMBOLS = 1 << 20

#: A pair's spelling costs ``exp(step / COST_STEPS) - 1`` nats, for a step of one byte.
COST_STEPS = 20

NO_SYMBOL = 255
PLAIN = " abcdefghijklmnopqrstuvwxyz0123456789.,-'\"():;|"
CAPITAL, OTHERS = len(PLAIN), len(PLAIN) + 1  # 16 symbols from OTHERS on begin the spelling of other characters


def symbol_table() -> np.ndarray:
    """The symbols that spell each UTF-16 unit: one to three, no two units alike but for white space."""
    units = np.arange(1 << 16)
    table = np.stack([OTHERS + (units >> 12), units >> 6 & 63, units & 63], axis=1).astype(np.uint8)
    for symbol, character in enumerate(PLAIN):
        table[ord(character)] = symbol, NO_SYMBOL, NO_SYMBOL
        if character.isalpha():
            table[ord(character.upper())] = CAPITAL, symbol, NO_SYMBOL
    table[9:14] = table[32]
    return table


SYMBOLS = symbol_table()


def ngram_keys(text: str) -> np.ndarray:
    """Key of the n-gram that ends at each symbol of a text; white space comes before it."""
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), dtype=np.uint16)
    spelled = SYMBOLS[units].ravel()
    spelled = spelled[spelled != NO_SYMBOL]
    symbols = np.concatenate([np.zeros(ORDER - 1, dtype=np.uint32), spelled])
    keys = np.zeros(len(spelled), dtype=np.uint32)
    for k in range(ORDER):
        keys = keys << np.uint32(SYMBOL_BITS) | symbols[k : k + len(spelled)]
    return keys


def ngram_totals(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, ascending, and how often each occurs."""
    ngrams, totals = np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)

    def add(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        known, place = np.unique(np.concatenate([ngrams, found]), return_inverse=True)
        sums = np.zeros(len(known), dtype=np.int64)
        sums[place[: len(ngrams)]] = totals
        sums[place[len(ngrams) :]] += counts
        return known, sums

    waiting, size = [], 0
    for text in texts:
        if text:
            waiting.append(ngram_keys(text))
            size += len(waiting[-1])
            if size >= COUNTED_SYMBOLS:
                ngrams, totals = add(waiting)
                waiting, size = [], 0
    return add(waiting) if waiting else (ngrams, totals)


def count_ngrams(text: DataFrame) -> DataFrame:
    """``ngram`` and its ``count`` over all rows of a one-column frame of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams, totals = ngram_totals(value for batch in batches for value in batch.iloc[:, 0])
        yield pd.DataFrame({"ngram": ngrams.astype(np.int64), "count": totals})

    return text.mapInPandas(count, "ngram bigint, count bigint").groupBy("ngram").agg(F.sum("count").alias("count"))


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities in sorted arrays, one set per order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        order = np.argsort(ngrams)
        keys, values = ngrams[order].astype(np.int64), counts[order].astype(np.float64)
        levels = [(keys, values)]
        for n in range(ORDER - 1, 0, -1):  # how many symbols were seen before each shorter n-gram
            keys, values = np.unique(keys & ((1 << SYMBOL_BITS * n) - 1), return_counts=True)
            levels.append((keys, values.astype(np.float64)))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for n, (keys, values) in enumerate(reversed(levels), start=1):
            contexts, place = np.unique(keys >> SYMBOL_BITS, return_inverse=True)
            totals = np.bincount(place, weights=values)
            kinds = np.minimum(values, 3).astype(int)
            discounts = self.discounts(values)[kinds]
            left = np.bincount(place, weights=discounts) / totals
            lower = self.probability(keys & ((1 << SYMBOL_BITS * (n - 1)) - 1), n - 1)
            own = (values - discounts) / totals[place] + left[place] * lower
            self.levels.append((keys, own, contexts, left))

    @staticmethod
    def discounts(counts: np.ndarray) -> np.ndarray:
        """Discount for counts 0, 1, 2 and 3 or more, from how many n-grams have each count."""
        one, two, three, four = ((counts == k).sum() for k in (1, 2, 3, 4))
        if not (one and two and three):
            return np.array([0.0, 0.5, 0.5, 0.5])
        share = one / (one + 2 * two)
        found = [0.0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
        return np.clip(found, 0.0, [0.0, 0.95, 1.9, 2.9])

    def probability(self, keys: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last symbol after the others."""
        if n == 0:
            return np.full(len(keys), 1 / (1 << SYMBOL_BITS))
        known, own, contexts, left = self.levels[n - 1]
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = known[place] == keys
        result = own[place]
        if not found.all():
            new = keys[~found]
            at = np.minimum(np.searchsorted(contexts, new >> SYMBOL_BITS), len(contexts) - 1)
            weight = np.where(contexts[at] == new >> SYMBOL_BITS, left[at], 1.0)
            result[~found] = weight * self.probability(new & ((1 << SYMBOL_BITS * (n - 1)) - 1), n - 1)
        return result

    def spelling_costs(self, words: list[str]) -> np.ndarray:
        """Minus the log probability of each word's spelling, with the space after it."""
        keys = ngram_keys(" ".join(words) + " ")
        distinct, place = np.unique(keys, return_inverse=True)
        costs = -np.log(self.probability(distinct.astype(np.int64)))[place]
        ends = np.flatnonzero((keys & ((1 << SYMBOL_BITS) - 1)) == 0)
        return np.diff(np.cumsum(costs)[ends], prepend=0.0)


def fit_spelling(docs: DataFrame) -> tuple[KneserNey | None, int, int]:
    """The spelling of all texts, and their numbers of symbols and spaces; the driver gets at most 64**ORDER counts."""
    counts = count_ngrams(docs.select("text")).toPandas()
    if not len(counts):
        return None, 0, 0
    ngrams, found = counts["ngram"].to_numpy(), counts["count"].to_numpy()
    return KneserNey(ngrams, found), int(found.sum()), int(found[ngrams & ((1 << SYMBOL_BITS) - 1) == 0].sum())


def repeated_lines(text: str) -> int:
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif WORD.search(line):
            seen.add(line)
    return repeated


def words_in_repeats(hashes: np.ndarray) -> int:
    windows = run_hashes(hashes, REPEAT_WINDOW)
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[place] > 1) if len(windows) else windows
    return covered(starts, REPEAT_WINDOW, len(hashes)) if len(starts) else 0


BASE = np.dtype([(name, "<i8") for name in ("key", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_pairs", "pair_chars")])
DEALT = "block bigint, part int, bucket int, n_texts int, texts binary, uses binary, pairs binary, costs binary"


def deal_pairs(block: int, rows: list[tuple], known: list[str], spelling: KneserNey, buckets: int) -> pd.DataFrame:
    """Rows of DEALT for a block of texts (key, text, language, places of their words in ``known``).

    A row has the pairs of one bucket, text by text, each once a text; ``uses`` says how many each text has.
    The first also has the texts' BASE measures.
    """
    known_hashes = np.fromiter((xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) for word in known), dtype=np.uint64)
    known_sizes = np.fromiter(map(len, known), dtype=np.int64)
    known_costs = spelling.spelling_costs(known) if known else np.empty(0)
    texts, found = np.zeros(len(rows), dtype=BASE), []
    for at, (key, text, language, words) in enumerate(rows):
        hashes, sizes, cost = known_hashes[words], known_sizes[words], known_costs[words]
        pairs, size = hashes.copy(), sizes + 1
        pairs[1:] += hashes[:-1] * MULTIPLIER
        pairs = (pairs ^ pairs >> np.uint64(29) ^ np.uint64(language % (1 << 64))) * MULTIPLIER
        pairs, first = np.unique(pairs ^ pairs >> np.uint64(32), return_index=True)
        cost[1:] += known_costs[words[:-1]]
        size[1:] += sizes[:-1] + 1
        steps = np.clip(np.rint(COST_STEPS * np.log1p(cost[first])), 0, 255).astype(np.uint8)
        found.append((pairs.astype(np.uint32), ((pairs >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint32), steps))
        symbols = len(NOT_SYMBOLS.sub("", text))
        texts[at] = key, language, len(words), sizes.sum(), symbols, repeated_lines(text), words_in_repeats(hashes), len(pairs), size[first].sum()
    pairs, bucket, steps = (np.concatenate(parts) for parts in zip(*found))
    uses = np.stack([np.bincount(own, minlength=buckets) for _, own, _ in found], axis=1)
    uses = uses.astype(np.min_scalar_type(uses.max()))
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]
    return pd.DataFrame({
        "block": block, "part": np.arange(buckets) % PARTS, "bucket": np.arange(buckets), "n_texts": len(rows),
        "texts": [texts.tobytes()] + [None] * (buckets - 1), "uses": [row.tobytes() for row in uses],
        "pairs": [part.tobytes() for part in np.split(pairs[order], ends)], "costs": [part.tobytes() for part in np.split(steps[order], ends)],
    })


def add_bucket(rows: list, new_weight: float, totals: dict[int, np.ndarray]) -> None:
    """Add to each text's total the logs of how many other texts have its pairs, or of how likely they are spelled."""
    pairs = np.concatenate([np.frombuffer(row.pairs, dtype=np.uint32) for row in rows])
    steps = np.concatenate([np.frombuffer(row.costs, dtype=np.uint8) for row in rows])
    _, place, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    spelled = np.log(new_weight) - np.expm1(np.arange(256) / COST_STEPS)
    others = np.log(np.maximum(counts - COPIES, 1))[place]
    logs = np.where(counts[place] > COPIES, np.logaddexp(others, spelled[steps]), spelled[steps])
    start = 0
    for row in rows:
        uses = np.frombuffer(row.uses, dtype=f"<u{len(row.uses) // row.n_texts}")
        size = int(uses.sum())
        total = np.bincount(np.repeat(np.arange(row.n_texts), uses), logs[start : start + size], row.n_texts)
        totals[row.block] = totals.get(row.block, 0) + total.astype(np.float32)
        start += size


def text_measures(docs: DataFrame, spelling: KneserNey | None, symbols: int, new_weight: float) -> DataFrame:
    """BASE measures and ``log_likelihood`` for each row of ``docs`` (``__key``, ``text``, ``__language``).

    Spelling weighs as much as ``new_weight`` uses of pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spelling)
    buckets = PARTS * (1 + symbols // (PARTS * BUCKET_CHARS))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, rows, known, waiting = TaskContext.get().partitionId() << 32, [], {}, 0
        for batch in batches:
            for key, text, language in zip(batch["__key"].tolist(), batch["text"], batch["__language"].tolist()):
                words = np.fromiter((known.setdefault(word, len(known)) for word in WORD.findall(text or "")), dtype=np.int32)
                rows.append((key, text or "", language, words))
                waiting += len(words)
                if waiting >= BLOCK_WORDS:
                    yield deal_pairs(block, rows, list(known), shared.value, buckets)
                    block, rows, known, waiting = block + 1, [], {}, 0
        if rows:
            yield deal_pairs(block, rows, list(known), shared.value, buckets)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        texts: dict[int, bytes] = {}
        rows: list = []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if rows and rows[0].bucket != row.bucket:
                    add_bucket(rows, new_weight, totals)
                    rows = []
                rows.append(row)
                if row.texts is not None:
                    texts[row.block] = row.texts
        if rows:
            add_bucket(rows, new_weight, totals)
        for block, total in totals.items():
            yield pd.DataFrame({"block": [block], "texts": [texts.get(block)], "total": [total.tobytes()]})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        texts = np.frombuffer(next(part for part in parts["texts"] if part is not None), dtype=BASE)
        totals = sum(np.frombuffer(part, dtype=np.float32).astype(np.float64) for part in parts["total"])
        return pd.DataFrame(texts).assign(log_likelihood=totals)

    dealt = docs.mapInPandas(deal, DEALT).repartition("part").sortWithinPartitions("bucket")
    weighed = dealt.mapInPandas(weigh, "block bigint, texts binary, total binary")
    return weighed.groupBy("block").applyInPandas(add_up, ", ".join(f"{name} bigint" for name in BASE.names) + ", log_likelihood double")


VERDICT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity", "base_failed", "kept")


def with_verdict(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures in ``__measures``, and ``__failed`` and ``__kept``."""
    language = F.xxhash64(F.col("lang").isNull(), "lang")
    keyed = docs.withColumn("__key", F.xxhash64(language, F.coalesce("text", F.lit(""))))
    spelling, symbols, spaces = fit_spelling(docs)
    new_weight = float(spaces + 1)
    measures = text_measures(keyed.select("__key", "text", language.alias("__language")), spelling, symbols, new_weight)
    measured_path = new_work_dir(docs.sparkSession, "quality")
    measures.write.parquet(measured_path)
    measured = docs.sparkSession.read.parquet(measured_path)
    sizes = measured.groupBy("language").agg(F.log(F.sum("n_pairs") + new_weight).alias("size"))
    scored = measured.join(F.broadcast(sizes), "language").withColumns({
        "log_perplexity": F.try_divide(F.col("n_pairs") * F.col("size") - F.col("log_likelihood"), F.col("pair_chars").cast("double")),
        "__failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    })
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = scored.where(~F.col("__failed")).groupBy("language").agg(quartiles.alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    room = BAND_WIDTH * (high - low) + SHORT_TEXT_ROOM / F.sqrt(F.greatest("word_chars", F.lit(1)))
    inside = F.col("log_perplexity").between(low - room, high + room)
    verdicts = scored.join(F.broadcast(bands), "language", "left").select(
        F.col("key").alias("__key"), F.struct(*VERDICT_COLUMNS[:6]).alias("__measures"), "__failed",
        (~F.col("__failed") & F.coalesce(inside, F.lit(False))).alias("__kept"),
    )
    return keyed.join(verdicts.dropDuplicates(["__key"]), "__key").drop("__key")


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with base measures, ``base_failed``, ``log_perplexity`` and ``kept``; columns of these names are replaced.

    The base checks fail texts of under 10 words, or with over a fifth of the words in
    repeated windows. The others are kept if their log perplexity lies in the band of their
    language, which spans the quartiles of its unfailed texts and BAND_WIDTH ranges beyond,
    and a little more for short texts.
    """
    others = [name for name in docs.columns if name not in VERDICT_COLUMNS]
    return with_verdict(docs.select(*others)).select(
        *others, "__measures.*", F.col("__failed").alias("base_failed"), F.col("__kept").alias("kept")
    )


def drop_poor_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns as they were."""
    return with_verdict(docs).where("__kept").select(*docs.columns)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs).drop("text")

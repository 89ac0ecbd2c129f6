"""Corpus operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import bpe, chat, decontamination, line_runs, quality, sharding, token_counts, token_files, url_rules
from kpiforge.session import new_work_dir

SCHEMA = "doc_id bigint, text string, lang string, extra string, line int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeghilmnorstu") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and repeated texts, long pieces, and columns with clashing names."""
    base = prose(1, 200)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    texts = [
        (1, base), (2, near), (3, base), (3, base), (None, prose(2, 90)), (5, None), (6, ""), (7, "  \n\n "),
        (8, "x" * 3000), (9, f"{prose(3, 20)}\n{prose(4, 60)}\n{prose(5, 20)}"), (10, f"{prose(6, 30)}\n{prose(4, 60)}"),
        (11, " ".join(reversed(words))), (12, "it's <|endoftext|> é 中文 🎉"),
    ]
    return spark.createDataFrame([(i, text, None if i == 1 else "en", "e", 0) for i, text in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_library_and_round_trips(docs, empty):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    ranks = bpe.codec(bpe.read_ranks(path)).ranks
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    stored_ids = bpe.decode(F.col("token_ids"), bpe.read_ranks(path))
    for row in bpe.encode_documents(docs.withColumn("decoded", F.lit(1)), path).withColumn("again", stored_ids).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == bytes(row.again).decode() == (row.text or "")
    assert bpe.encode_documents(empty, path).count() == 0


def test_pieces_in_one_queue_encode_as_they_do_alone():
    import tiktoken

    ranks = bpe.codec(bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))).ranks
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(7)
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 300))) for letters in ("ab", "a", "é a", "\n \t", "thein ") for _ in range(40)]
    assert [ids.tolist() for ids in bpe.Codec(ranks).encode_texts(texts)] == [library.encode_ordinary(text) for text in texts]


def test_token_counts_equal_library():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.Counter(file.read())
    long = prose(7, 30_000)
    for text in ("", " ", "a  b\n\n c's", "<|endoftext|>x<|endoftext|>", "é中🎉" * 9, long, "z" * 70_000 + " " * 70_000 + "y"):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_repeated_run_is_cut_from_the_later_document(docs, empty):
    found = {row.doc_id: row for row in line_runs.remove_repeated_runs(docs.where("doc_id >= 5 OR doc_id IS NULL")).collect()}
    assert found[9].n_removed_lines == 0
    assert (found[10].n_removed_lines, found[10].text) == (1, prose(6, 30))
    assert found[5].text is None and found[7].text == "  \n\n "
    assert line_runs.remove_repeated_runs(empty).count() == 0


def test_every_run_meets_its_own_first_copy(spark):
    notice = prose(20, 30)
    passage = f"{prose(21, 15)}\n{notice}\n\n{prose(22, 15)}"
    texts = [f"{prose(23, 20)}\n{notice}\n{prose(24, 20)}", f"{prose(25, 20)}\n{passage}", f"{passage}\n{prose(26, 20)}"]
    pick = random.Random(3)
    lines = [prose(30 + k, size) for k, size in enumerate((5, 12, 20, 26, 48, 60))] + [" "]
    texts += ["\n".join(pick.choices(lines, k=12)) for _ in range(30)]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        own = [(place, line) for place, line in enumerate(text.split("\n")) if line.strip()]
        cut = set()
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(line for _, line in own[start:end])
                if sum(len(line.split()) for line in run) >= line_runs.MIN_WORDS:
                    if run in seen:
                        cut |= {place for place, _ in own[start:end]}
                    seen.add(run)
        expected[doc] = "\n".join(line for place, line in enumerate(text.split("\n")) if place not in cut), len(cut)
    rows = spark.createDataFrame([(doc, text, "en", "e", 0) for doc, text in enumerate(texts)], SCHEMA)
    found = {row.doc_id: (row.text, row.n_removed_lines) for row in line_runs.remove_repeated_runs(rows).collect()}
    assert expected[2] == (f"\n{prose(26, 20)}", 3)
    assert found == expected


def test_decontamination_equals_brute_force(spark, docs, empty):
    words = prose(1, 200).split()
    items = [(1, " ".join(words[40:60])), (2, " ".join(words[5:8])), (3, None), (4, prose(99, 30)), (5, " ".join(words[90:99]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for row in decontamination.mark_contaminated(docs, benchmark).collect():
        own, hit, names = decontamination.words_of(row.text), set(), set()
        for item, text in items:
            other = decontamination.words_of(text)
            size = min(10, len(other))
            windows = {tuple(other[k : k + size]) for k in range(len(other) - size + 1)} if size else set()
            for start in range(len(own) - size + 1):
                if tuple(own[start : start + size]) in windows:
                    hit |= set(range(start, start + size))
                    names.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
    assert decontamination.mark_contaminated(empty, benchmark).count() == 0
    assert decontamination.mark_contaminated(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_quality_rejects_noise_and_keeps_prose(spark, empty):
    pick = random.Random(5)
    noise = " ".join("".join(pick.choice("qxzjkvw#%0") for _ in range(6)) for _ in range(150))
    rows = [(i, prose(i, 150), "en", "e", 0) for i in range(60)] + [(100, noise, "en", "e", 0), (101, None, None, None, None)]
    rows.append((102, "one two three four five six " * 9, "en", "e", 0))
    found = {row.doc_id: row for row in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].kept for i in range(60))
    assert not found[100].kept and not found[100].base_failed
    assert found[101].base_failed and found[102].base_failed and found[102].n_repeat_words == 54
    assert quality.judge_quality(empty).count() == 0


def test_quality_tells_words_in_their_order_from_shuffled_ones(spark):
    """Sentences made up from a few hundred set phrases, and the same words in random order."""
    pick = random.Random(7)
    phrases = [prose(1000 + i, 6) for i in range(300)]
    texts = [" ".join(pick.sample(phrases, 40)) for _ in range(80)]
    words = texts[0].split()
    pick.shuffle(words)
    rows = [(i, text, "en", "e", 0) for i, text in enumerate([*texts, " ".join(words)])]
    rows += [(200 + i, text, "fr", "e", 0) for i, text in enumerate(texts[:1])]
    found = {row.doc_id: row for row in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].kept for i in range(80)) and not found[80].kept and not found[80].base_failed
    assert found[200].log_perplexity > 1.5 * found[0].log_perplexity  # another language has none of its pairs


def test_every_character_has_its_own_spelling():
    table = quality.symbol_table()
    assert table[table != quality.NO_SYMBOL].max() < 1 << quality.SYMBOL_BITS
    alike = {bytes(symbols) for unit, symbols in enumerate(table) if unit not in (9, 10, 11, 12, 13)}
    assert len(alike) == (1 << 16) - 5


def test_model_probabilities_sum_to_one():
    keys, counts = np.unique(quality.ngram_keys(prose(3, 400)), return_counts=True)
    model = quality.KneserNey(keys, counts)
    context = int(keys[10]) >> 6 << 6
    assert model.probability(np.arange(context, context + 64)).sum() == pytest.approx(1)


def test_shards_are_even_and_slots_gapless(spark, docs, empty):
    rows = spark.createDataFrame([(i, prose(i % 300, 20), "en", "e", 0) for i in range(2000)], SCHEMA)
    found = sharding.shard_documents(rows, 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert sharding.shard_documents(docs, 8).count() == docs.count()
    assert sharding.shard_documents(empty, 8).count() == 0


def test_url_rules(spark):
    urls = {
        "http://a.Example.COM/de/x": "example.com/de/", "https://example.net/en/": "example.net/en/", "x://b.net/q?z": "net/",
        "http://net": None, "http://fr.org/fr/1": "org/fr/", "http://notexample.com/de/": None, None: None, "junk": None,
    }
    pages = spark.createDataFrame([(url, 1) for url in urls], "url string, extra int")
    found = {row.url: row for row in url_rules.judge_urls(pages, url_rules.BLOCKED, url_rules.ALLOWED).collect()}
    assert {url: row.rule for url, row in found.items()} == urls
    assert {url for url, row in found.items() if row.verdict == "block"} == {"http://a.Example.COM/de/x", "x://b.net/q?z"}


def test_cascade_is_exact_with_small_filters(spark):
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    levels = url_rules.build_cascade(universe.where("key % 7 = 0"), universe, bits_per_key=4)
    assert len(levels) > 2
    assert universe.where(url_rules.in_cascade(F.col("key"), levels) != (F.col("key") % 7 == 0)).count() == 0


def test_chat_format_gives_back_turns(spark):
    # Made-up turns that hold the format's own marks.
    turns = [(1, 1, "assistant", "b<|end|>"), (1, 0, "user", "a &lt;| <|next|>"), (1, 2, "assistant", None), (2, 0, None, "")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    found = {row.conv_id: row for row in rows.withColumn("turns", chat.parse_formatted(F.col("formatted"))).collect()}
    assert [tuple(turn) for turn in found[1].turns] == [("user", "a &lt;| <|next|>"), ("assistant", "b<|end|>"), ("assistant", "")]
    assert [tuple(turn) for turn in found[2].turns] == [("", "")]
    assert found[1].formatted.count(chat.START) == 2


def test_token_files_give_back_ids(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, new_work_dir(spark, "test"), path, sequence=16)
    rows = token_files.read_token_files(files).orderBy("start").collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert [row.doc_id for row in rows] == sorted((row.doc_id for row in docs.collect()), key=lambda i: i or 0)
    for row in rows:
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, new_work_dir(spark, "test"), path)).count() == 0


def test_words_encode_as_they_do_in_their_text():
    """Texts made up from odd characters, among them all kinds of white space and combining marks."""
    from tokenizers import Tokenizer

    path, pick = os.path.join(TOKENIZERS, "word_bpe_49k.json"), random.Random(11)
    with open(path, encoding="utf-8") as file:
        content = file.read()
    library, known = Tokenizer.from_file(path), token_files.word_ids(content)
    parts = [*" \n\t\r\x0b\x0c\x1c\x1f\x85\xa0\u2028\u3000\u200b", *"aAeEİßΣσς'’.,-19²\u0301\u0323\u1100\u1161中🎉\0", "'s", "'RE", "the", "<|endoftext|>", "</w>"]
    texts = ["", " ", *("".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(5000))]
    for text, ids in zip(texts, known.encode(texts, 2)):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], repr(text)
    assert not token_files.words_stand_alone(content.replace('"Removed"', '"Isolated"'))


def test_new_words_go_to_the_tokenizer_together():
    path, given = os.path.join(TOKENIZERS, "word_bpe_49k.json"), []
    with open(path, encoding="utf-8") as file:
        library = token_files.load_tokenizer(file.read())

    class Counted:
        def __getattr__(self, name):
            return lambda texts, **options: given.extend(texts) or getattr(library, name)(texts, **options)

    text = " ".join(f"word{n}" for n in range(2000))
    found = token_files.WordIds(Counted()).encode([text, text], 2)
    assert [ids.tolist() for ids in found] == [[*library.encode(text, add_special_tokens=False).ids, 2]] * 2
    assert len(given) < 20


def test_ngrams_are_counted_in_little_memory(monkeypatch):
    monkeypatch.setattr(quality, "COUNTED_SYMBOLS", 1000)
    texts = [prose(seed, 50) for seed in range(20)] + [None, ""]
    tracemalloc.start()
    ngrams, totals = quality.ngram_totals(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected, counts = np.unique(np.concatenate([quality.ngram_keys(text) for text in texts if text]), return_counts=True)
    assert ngrams.tolist() == expected.tolist() and totals.tolist() == counts.tolist()
    assert peak < 10_000_000


def test_quality_keeps_or_replaces_columns_of_its_own_names(docs):
    clashing = docs.withColumns({"n_words": F.lit("mine"), "upper": F.lit(1), "kept": F.lit("also")})
    judged = quality.judge_quality(clashing)
    assert sorted(judged.columns) == sorted({*docs.columns, "upper", *quality.VERDICT_COLUMNS})
    left = quality.drop_poor_quality(clashing)
    assert left.columns == clashing.columns and {(row.n_words, row.kept) for row in left.collect()} <= {("mine", "also")}
    assert left.count() == judged.where("kept").count() > 0

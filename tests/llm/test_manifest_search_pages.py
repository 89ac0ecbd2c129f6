"""Manifest, lexical search and page text against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import html
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import manifest, pages, search

DOCS = "doc_id bigint, text string, source string, score string, tree int"


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(7)
    words = ["the", "of", "Ähre", "cat", "Cat", "x9", "rare", "中文", "end"]
    text = lambda: " ".join(pick.choices(words, k=pick.randint(0, 12)))
    rows = [(i, text(), pick.choice(["a", "b"]) if i % 3 else "hot", "s", 1) for i in range(900)]
    rows += [(1000, None, None, None, None), (1001, "", "lonely", None, None), (None, "cat", "a", None, None), (None, "cat", "a", None, None)]
    rows += [(1002, "the rare cat " * 20_000, "é", None, None), (5, "same id", "a", None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the leaf upwards."""
    proofs, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(s, min(s + manifest.FANOUT, len(leaves))) for s in range(0, len(leaves), manifest.FANOUT)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    proofs[i] += [leaves[j] for j in run if j != k]
        leaves = [digest(*(leaves[k] for k in run)) for run in runs]
        members = [[i for k in run for i in members[k]] for run in runs]
    return leaves[0], proofs


def test_manifest_equals_a_plain_tree(docs, nothing):
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    build = lambda rows: manifest.build_manifest(rows, F.col("source"), leaf, "doc_id", ["doc_id", "source", "tree"])
    coded = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    by_source = defaultdict(list)
    for row in docs.collect():
        by_source[row.source].append((row.doc_id is not None, row.doc_id or 0, digest(coded(row.doc_id), coded(row.text))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(by_source[s])]) for s in sources}
    root, upper = plain_tree([trees[s][0] for s in sources])
    expected = Counter()
    for s, last in zip(sources, upper):
        for (*_, own), proof in zip(sorted(by_source[s]), trees[s][1]):
            expected[s, own, trees[s][0], root, digest(*proof, *last), root] += 1
    found = build(docs).select(
        "source", "leaf", "subroot", "root", manifest.proof_digest(F.col("steps")), manifest.fold_proof(F.col("leaf"), F.col("steps"))
    )
    assert Counter(map(tuple, found.collect())) == expected
    assert build(nothing).count() == 0


def test_blocks_of_a_last_smaller_subtree_reach_all_others(spark, monkeypatch):
    monkeypatch.setattr(manifest, "FANOUT", 3)
    monkeypatch.setattr(manifest, "BLOCK", 9)
    for size in (1, 9, 10, 28, 100, 250):
        rows = spark.range(size).withColumnRenamed("id", "doc_id")
        built = manifest.build_manifest(rows, F.lit("one"), manifest.leaf_digest(F.col("doc_id")), "doc_id", ["doc_id"])
        root, _ = plain_tree([digest(f"{len(str(i))}:{i}") for i in range(size)])
        folded = manifest.fold_proof(F.col("leaf"), F.col("steps"))
        assert built.select("doc_id", "root", folded).distinct().count() == size
        assert {tuple(row) for row in built.select("root", folded).distinct().collect()} == {(root, root)}


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    counts = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    known = [(doc, terms, sum(terms.values())) for doc, text in docs if (terms := counts(text))]
    total, length = len(known), sum(size for *_, size in known)
    frequency = Counter(term for _, terms, _ in known for term in terms)
    weight = lambda term: math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[term] + 1)))
    found = []
    for item, text in items:
        scores = []
        for doc, terms, size in known:
            norm = 75 + 25 * size * total // length
            score = sum(n * weight(t) * (10**9 * terms[t] // (1000 * terms[t] + 12 * norm)) for t, n in counts(text).items())
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:limit], start=1)]
    return found


@pytest.mark.parametrize("small_trees", [False, True])
def test_search_equals_a_scan(spark, docs, nothing, monkeypatch, small_trees):
    if small_trees:  # many blocks of queries, and leaves of one document
        monkeypatch.setattr(search, "BLOCK_TERMS", 3)
        monkeypatch.setattr(search, "LEAF_DOCS", 1)
    queries = [(1, "the rare Cat"), (2, "中文, ähre x9!"), (3, None), (4, ""), (5, "unknown"), (None, "end end of"), (7, "the"), (7, "the")]
    items = spark.createDataFrame(queries, "item_id bigint, text string")
    found = [tuple(row) for row in search.rank_documents(docs, items, 7).collect()]
    rows = [(row.doc_id, row.text) for row in docs.collect()]
    assert sorted(found, key=repr) == sorted(plain_search(rows, queries, 7), key=repr)
    assert search.rank_documents(nothing, items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def common_length(a: list[int], b: list[int]) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, left in enumerate(a):
        for j, right in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if left == right else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    pick = random.Random(3)
    for _ in range(2_000):
        a, b = ([pick.randint(0, 4) for _ in range(pick.randint(0, 12))] for _ in range(2))
        places = sorted(pages.shared_lines(np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)))
        rest = iter(b)
        assert len(places) == common_length(a, b) and all(a[at] in rest for at in places)


def test_lines_shared_with_the_nearest_page_go(spark):
    menu, foot = "<div>Home</div><div>Shop &amp; more</div>", "<div>Imprint</div>"
    page = lambda *lines: menu + "".join(f"<div>{line}</div>" for line in lines) + foot
    rows = [
        (1, "http://a.test/news/1", page("First <b>story</b>", "It&nbsp;ends\n here")),
        (2, "http://a.test/news/2", page("Second story")),
        (3, "http://b.test/news/2", page("Other host")),
        (4, "http://a.test/zoo", None),
        (5, None, page("No address")),
        (6, "http://c.test/x", page("Copied")),
        (7, "http://c.test/y", page("Copied")),
    ]
    found = {row.page_id: row.text for row in pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    whole = "Home Shop & more {} Imprint"
    assert found == {
        1: "First story It ends here", 2: "Second story", 3: whole.format("Other host"), 4: "", 5: whole.format("No address"),
        6: whole.format("Copied"), 7: whole.format("Copied"),
    }


def test_markup_decides_where_it_says_what_a_line_is(spark):
    article = "<article><h1>Title &lt;1&gt;</h1><p>Same words<br>in both<p>open <i>par</i>agraph {}<div class='reader-comments'><p>Nice!</p></div></article>"
    site = "<head><title>T</title></head><nav><ul><li>Menu</ul></nav><!-- <p>no</p> --><script>var a='</p><p>x';</script><div id=\"top-ad\">Buy <div>now</div> {0}</div>{1}<footer>f {0}"
    rows = [(n, f"http://a.test/{n}", site.format(n, article.format(n)), "old") for n in range(40)]
    rows.append((99, "http://a.test/long", f"<article>{'<p>a b</p>' * 50_000}</article>", None))
    table = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    found = {row.page_id: row.text for row in pages.extract_text(table).collect()}
    assert found.pop(99) == " ".join(["a b"] * 50_000)
    assert found == {n: f"Title <1> Same words in both open paragraph {n}" for n in range(40)}
    assert pages.extract_text(table.limit(0)).columns == table.columns


def test_character_references_are_decoded_once():
    assert pages.lines_of("<p>&amp;lt; &eacute;&#33; a&am</p>")[0] == [html.unescape("&amp;lt; &eacute;&#33; a&am")]

"""Main text of web pages, by the differences between neighbouring pages of a site.

A page is cut into lines, one per block of markup. Pages of a host are ordered by URL path, and
each page is paired with the nearer of its two neighbours: the one that shares more of the
path's beginning, then the one before. Their lines are aligned by longest common subsequence,
and the lines that both have are the site's own, so they are deleted.

That is wrong where articles quote each other or are copied, and where a site changes its
notices from page to page. So the markup is checked afterwards, where it says what a line is:
lines in an article's element stay, and lines outside it go, if the page has one; lines of
menus, adverts, forms, comments and the like always go.

A page whose neighbours are copies of it, or that has none, is compared with nothing. Null and
empty pages have an empty text. Rows that agree in id, URL and HTML have the same text.
"""

from __future__ import annotations

import html
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from kpiforge.llm.hashing import WordHashes
from kpiforge.llm.ordering import stored, with_places
from kpiforge.sources.tables import read_table

#: Markup, and the text between: comments, declarations, elements whose content isn't markup, and tags.
PARTS = regex.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(script|style|template|noscript|textarea|svg|iframe|select|title)\b.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?|[^<]+|<""",
    regex.IGNORECASE | regex.DOTALL,
)

#: Elements inside a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that never hold article text, and words that mark others as such in class, id and role.
SITE_ELEMENTS = frozenset("nav aside footer form menu dialog button".split())
SITE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer menu navbar navigation nav newsletter notice notices popup promo promotion related search share sharing sidebar social "
    "sponsored subscribe".split()
)
MARKS = regex.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", regex.IGNORECASE)
WORDS = regex.compile(r"[A-Za-z]+")

#: Neighbouring pages that one task looks at together; those at the edges are also sent to the next group.
GROUP = 64

#: What the markup says about a line.
SITE, UNKNOWN, ARTICLE = 0, 1, 2


def is_site_part(name: str, attributes: str) -> bool:
    if name in SITE_ELEMENTS:
        return True
    marks = (word for found in MARKS.findall(attributes) for word in WORDS.findall("".join(found)))
    return any(word.lower() in SITE_WORDS for word in marks)


def lines_of(page: str | None) -> tuple[list[str], list[int]]:
    """The lines of a page's HTML, and what the markup says about each."""
    lines: list[str] = []
    kinds: list[int] = []
    line: list[str] = []
    site, depth, articles = "", 0, 0  # the open site element, how often its name is open, and open articles

    def end() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            lines.append(text)
            kinds.append(SITE if site else ARTICLE if articles else UNKNOWN)

    for part in PARTS.finditer(page or ""):
        name = part[3]
        if name is None:
            if part[0][0] != "<" or part[0] == "<":
                line.append(part[0])
            continue
        name, closing = name.lower(), part[2]
        if name not in INLINE:
            end()
        if name in VOID:
            continue
        if site:
            if name == site:
                depth += -1 if closing else 1
            if not depth or name in ("article", "main") and not closing and not articles:
                site, depth = "", 0  # an article also ends a site element that was never closed
        if site:
            continue
        if not closing and (is_site_part(name, part[4]) or name == "header" and not articles):
            end()
            site, depth = name, 1
        elif name in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
    end()
    return lines, kinds


def shared_lines(mine: np.ndarray, other: np.ndarray) -> list[int]:
    """Places in ``mine`` that belong to a longest common subsequence with ``other``."""
    start, stop = 0, min(len(mine), len(other))
    while start < stop and mine[start] == other[start]:
        start += 1
    tail = 0
    while tail < stop - start and mine[len(mine) - 1 - tail] == other[len(other) - 1 - tail]:
        tail += 1
    found = [*range(start), *range(len(mine) - tail, len(mine))]
    left, right = mine[start : len(mine) - tail].tolist(), other[start : len(other) - tail].tolist()
    places: dict[int, int] = {}
    for at, value in enumerate(right):
        places[value] = places.get(value, 0) | 1 << at
    if not any(value in places for value in left):
        return found
    # Row i holds a bit per line of the other page, which is 0 where the best alignment of the first i lines grows.
    every = (1 << len(right)) - 1
    rows = [every]
    for value in left:
        row = rows[-1]
        hits = row & places.get(value, 0)
        rows.append((row + hits | row - hits) & every)
    at = len(right)
    for i in range(len(left), 0, -1):
        # Go back to the last line of the other page at which the alignment still grows.
        open_bits = ~rows[i] & ((1 << at) - 1)
        if not open_bits:
            break
        at = open_bits.bit_length()
        if rows[i - 1] >> (at - 1) & 1:
            found.append(start + i - 1)
            at -= 1
    return found


@F.pandas_udf(ArrayType(LongType()))
def line_hashes(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A hash per line of a page."""
    known = WordHashes()
    for batch in pages:
        yield pd.Series([known.of(lines_of(page)[0]).view(np.int64) for page in batch], dtype=object)


def common_start(a: str | None, b: str | None) -> int:
    return len(os.path.commonprefix([a or "", b or ""]))


@F.pandas_udf(ArrayType(IntegerType()))
def lines_of_neighbour(own: pd.DataFrame, before: pd.DataFrame, after: pd.DataFrame) -> pd.Series:
    """Places of the lines that each page shares with the nearer neighbour; each is a path and line hashes."""
    found = []
    for path, lines, *others in zip(own["path"], own["lines"], before["path"], before["lines"], after["path"], after["lines"]):
        pairs = [(p, l) for p, l in zip(others[::2], others[1::2]) if l is not None and not np.array_equal(l, lines)]
        nearest = max(pairs, key=lambda pair: common_start(path, pair[0]), default=None)
        found.append(shared_lines(lines, nearest[1]) if nearest else [])
    return pd.Series(found, dtype=object)


@F.pandas_udf(StringType())
def main_text(pages: pd.Series, shared: pd.Series) -> pd.Series:
    """The text that is left of each page without its shared lines, once the markup is checked."""
    texts = []
    for page, places in zip(pages, shared):
        lines, kinds = lines_of(page)
        gone = set() if places is None else set(places.tolist())
        least = ARTICLE if ARTICLE in kinds else UNKNOWN
        kept = (line for at, (line, kind) in enumerate(zip(lines, kinds)) if kind == ARTICLE or kind >= least and at not in gone)
        texts.append(" ".join(kept))
    return pd.Series(texts, dtype=object)


def url_part(pattern: str) -> Column:
    return F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))


def site_lines(pages: DataFrame) -> DataFrame:
    """Per page (``key``), the places of the lines that it ``shares`` with its nearest page."""
    host = F.lower(url_part(r"^[^:/?#]*://([^/?#]*)"))
    path = url_part(r"^[^:/?#]*://[^/?#]*([^#]*)")
    keys = pages.select("key", host.alias("host"), path.alias("path"), line_hashes("html").alias("lines"))
    places = stored(with_places(stored(keys.dropDuplicates(["key"]), "lines"), "host", ["path", "key"]), "places")
    group = lambda place: F.floor(place / GROUP)
    place, page = F.col("place"), F.struct("path", "lines")
    order = Window.partitionBy("host", "group").orderBy("place")
    around = (
        places.withColumn("group", F.explode(F.array_distinct(F.array(group(place - 1), group(place), group(place + 1)))))
        .select("*", page.alias("own"), F.lag(page).over(order).alias("before"), F.lead(page).over(order).alias("after"))
        .where(F.col("group") == group(place))
    )
    return around.select("key", lines_of_neighbour("own", "before", "after").alias("shares"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html and any others) with the main ``text``; a column of that name is replaced."""
    row = F.xxhash64("page_id", "url", "html")
    shares = site_lines(pages.select(row.alias("key"), "url", "html")).withColumnRenamed("key", "__key")
    return (
        pages.withColumn("__row", row)
        .join(shares, F.col("__row") == F.col("__key"), "left")
        .withColumn("text", main_text("html", "shares"))
        .select(*[name for name in pages.columns if name != "text"], "text")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    texts = extract_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

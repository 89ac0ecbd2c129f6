"""URL allow and block rules, looked up in a cascade of Bloom filters.

The first filter holds the listed keys, the next one the keys of the corpus that the first
takes for listed by mistake, the next one the listed keys that the second takes for such,
and so on until no mistake is left. For every key of the corpus the answer is then exact,
and the scan that applies the rules needs no join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.tables import read_table

HASHES = 4

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: Column, path: Column, rules: tuple[str, ...]) -> Column:
    """Each rule that could fit a URL: a parent domain and a leading part of the path.

    Keys have no more labels and folders than the longest rule has, as others fit none.
    """
    labels = max(rule.split("/", 1)[0].count(".") + 1 for rule in rules)
    folders = max(rule.count("/") for rule in rules)
    hosts = F.array(*[F.when(F.size(F.split(host, r"\.")) >= n, F.substring_index(host, ".", -n)) for n in range(1, labels + 1)])
    paths = F.array(
        *[F.when(F.size(F.split(path, "/")) > n, F.concat(F.substring_index(path, "/", n), F.lit("/"))) for n in range(1, folders + 1)]
    )
    pairs = F.transform(F.array_compact(hosts), lambda h: F.transform(F.array_compact(paths), lambda p: F.concat(h, p)))
    return F.array_distinct(F.flatten(pairs))


def bit_places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(HASHES)]


def build_filter(keys: DataFrame, level: int, bits_per_key: int) -> tuple[int, Column] | None:
    """The filter of a level over ``key``: its bits and their 64-bit words; None without keys."""
    count = keys.count()
    if not count:
        return None
    bits = 64 * math.ceil(count * bits_per_key / 64)
    words = (
        keys.select(F.explode(F.array(*bit_places(F.col("key"), level, bits))).alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("set"))
        .collect()
    )
    filled = dict(words)
    text = "[" + ",".join(str(filled.get(k, 0)) for k in range(bits // 64)) + "]"
    return bits, F.from_json(F.lit(text), "array<bigint>")


def in_filter(key: Column, level: int, built: tuple[int, Column]) -> Column:
    bits, words = built
    tests = [
        F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
        for place in bit_places(key, level, bits)
    ]
    return reduce(Column.__and__, tests)


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = 16) -> list[tuple[int, Column]]:
    """Filters that tell the ``listed`` keys from all others of the ``universe`` (column ``key``).

    The driver holds the filters alone: some bits per listed key, and per key mistaken for one.
    """
    levels: list[tuple[int, Column]] = []
    inside = listed.where("key IS NOT NULL").distinct()
    outside = universe.where("key IS NOT NULL")
    while built := build_filter(inside, len(levels), bits_per_key):
        mistaken = outside.where(in_filter(F.col("key"), len(levels), built))
        if not levels:
            mistaken = mistaken.join(inside, "key", "left_anti").distinct()
        levels.append(built)
        inside, outside = mistaken, inside
    return levels


def in_cascade(key: Column, levels: list[tuple[int, Column]]) -> Column:
    """Whether a key of the universe is listed: the first level that lacks it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(in_filter(key, level, levels[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, blocked: tuple[str, ...], allowed: tuple[str, ...]) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    A rule such as ``example.com/de/`` fits the host, its subdomains and every path that
    starts with its own; it ends in ``/``. A URL without a fitting rule is allowed. A rule
    that is both blocked and allowed blocks.
    """
    rules = (*blocked, *allowed)
    host, path = url_parts(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = rule_keys(F.col("host"), F.col("path"), rules)
    universe = parts.select(F.explode(keys).alias("key"))
    spark = pages.sparkSession
    block, allow = (
        build_cascade(spark.createDataFrame([(rule,) for rule in listed], "key string"), universe)
        for listed in (blocked, allowed)
    )
    fitting = F.filter(keys, lambda key: in_cascade(key, block) | in_cascade(key, allow))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("size"), key.alias("rule"))))
    return parts.withColumn("rule", longest["rule"]).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & in_cascade(F.col("rule"), block), "block").otherwise("allow")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, BLOCKED, ALLOWED).select("page_id", "host", "path", "rule", "verdict")

"""Landed on-chain query responses.

A response body is ``{"execution_id", "state", "result": {"rows": [...]}}``; each
row is an object keyed by Korean labels: a date key and measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge import presets
from kpiforge.functions.json import is_json

# Elements are read as text first, so that one which isn't an object spoils no other.
RESPONSE_SCHEMA = "struct<result: struct<rows: array<string>>>"
ELEMENT_SCHEMA = "map<string, string>"

NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def feed_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) from landed responses.

    rows: one per element of ``result.rows`` with its 0-based position, the day from
    the first date key present (text before the first space, as yyyy-MM-dd) and a
    ``measures`` map of every other key to a double (NULL when not a number).
    rejects: whole responses, with their body, that are no JSON or have no array at
    ``result.rows`` (position NULL), and elements without a readable date.
    """
    parsed = responses.select(
        "response_id", "query_name", "fetched_at", "body", F.when(is_json(F.col("body")), F.from_json("body", RESPONSE_SCHEMA)).alias("j")
    )
    result_rows = F.col("j.result.rows")
    bad_responses = parsed.filter(result_rows.isNull()).select(
        "response_id", "query_name", F.lit(None).cast("int").alias("position"), F.lit("no result.rows").alias("reason"), "body"
    )
    elements = parsed.filter(result_rows.isNotNull()).select(
        "response_id", "query_name", "fetched_at", F.posexplode(result_rows).alias("position", "element")
    ).withColumn("row", F.from_json("element", ELEMENT_SCHEMA))
    preferred, fallback = presets.FEED_DATE_KEYS
    row = F.col("row")
    date_key = F.when(F.map_contains_key(row, F.lit(preferred)), F.lit(preferred)).otherwise(F.lit(fallback))
    date_text = F.try_element_at(row, date_key)
    day = F.try_to_timestamp(F.substring_index(date_text, " ", 1), F.lit("yyyy-MM-dd")).cast("date")
    measures = F.transform_values(
        F.map_filter(row, lambda k, v: k != date_key), lambda k, v: F.when(v.rlike(NUMBER), v.try_cast("double"))
    )
    typed = elements.select(
        "response_id",
        "query_name",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        day.alias("day"),
        measures.alias("measures"),
    )
    rows = typed.filter(F.col("day").isNotNull())
    bad_rows = typed.filter(F.col("day").isNull()).select(
        "response_id", "query_name", "position", F.lit("no usable date").alias("reason"), F.lit(None).cast("string").alias("body")
    )
    return rows, bad_responses.unionByName(bad_rows)

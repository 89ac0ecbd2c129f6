"""Odd JSON, made up for these tests, costs only the part that is odd."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kpiforge.functions.json import is_json, json_integer_list
from kpiforge.plans import downloads, visitors
from kpiforge.session import new_work_dir
from kpiforge.sinks.summary_text import read_summary_lines
from kpiforge.sources.documents import flatten_documents
from kpiforge.sources.feeds import feed_rows

WHOLE = ['{"_id": "a"}', ' {"_id": "a", "x": [1, {"y": "}"}]} ']
BROKEN = ['{"_id": "a"} junk', '{"_id": "a"}]', '{"_id": "a"}}', '{"_id": "a"}, {"_id": "b"}', '{"_id": "a"}, 5', '{"_id": "a"', "", '{"_id": "a"}] [', '{"_id": "a"}, "x": {}']


@pytest.mark.parametrize("texts,expected", [(WHOLE, True), (BROKEN, False)])
def test_a_text_is_json_from_beginning_to_end(spark, texts, expected):
    rows = spark.createDataFrame([(text,) for text in texts], "doc string")
    assert {row[0] for row in rows.select(is_json(F.col("doc"))).collect()} == {expected}
    documents, rejects = flatten_documents(rows.withColumn("database", F.lit("qa")), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))
    assert (documents.count(), rejects.count()) == ((len(texts), 0) if expected else (0, len(texts)))


def test_an_odd_element_spoils_no_other(spark):
    payload = json.dumps({"made": [5, {"id": 101001}, None, {"id": "7"}, {"id": 1.5}, "x", []]})
    row = spark.createDataFrame([(payload,)], "contents string").select(json_integer_list(F.col("contents"), "$.made", "id")).first()
    assert row[0] == [None, 101001, None, 7, None, None, None]


def test_feed_elements_are_read_one_by_one(spark):
    rows = [5, {"일자(KST)": "2024-01-05", "일자": "x", "a": "5d", "b": " 1e3", "c": True, "d": None, "e": 2.5, "f": {"g": 1}}, None, {"일자": "2024-01-06 00:00"}, {"a": 1}]
    bodies = [json.dumps({"result": {"rows": rows}}), '{"result": {"rows": []}} junk', '{"result": {"rows": {}}}']
    responses = [(n, "q", dt.datetime(2024, 1, 7), body) for n, body in enumerate(bodies)]
    found, rejects = feed_rows(spark.createDataFrame(responses, "response_id bigint, query_name string, fetched_at timestamp, body string"))
    assert {(row.position, row.day.day): row.measures for row in found.collect()} == {
        (1, 5): {"일자": None, "a": None, "b": 1000.0, "c": None, "d": None, "e": 2.5, "f": None}, (3, 6): {}
    }
    assert sorted((row.response_id, row.position, row.body) for row in rejects.collect() if row.position is None) == [(1, None, bodies[1]), (2, None, bodies[2])]
    assert sorted(row.position for row in rejects.collect() if row.position is not None) == [0, 2, 4]


def test_summary_files_are_replaced_by_a_second_run(spark):
    folder = new_work_dir(spark, "summaries-test")
    daily = lambda count: spark.createDataFrame([("Launcher", dt.date(2024, 1, 5), count)], "file string, day date, downloads bigint")
    for count in (1, 2):
        downloads.write_download_summaries(spark, daily(count), folder)
        lines = [row.line for row in read_summary_lines(spark, folder).orderBy("line_no").collect()]
        assert lines == [f"2024-01-05: {count}", "", f"2024_January_Total_Count: {count}"]


def test_country_series_end_on_the_last_day_of_any_visitor(spark):
    day = lambda number: dt.date(2024, 1, number)
    counts = spark.createDataFrame([(day(1), "Chile", 2), (day(3), None, 1)], "day date, country string, new_visitors bigint")
    found = sorted(map(tuple, visitors.country_series(counts).collect()))
    assert found == [(day(1), "Chile", 2, 2), (day(2), "Chile", 0, 2), (day(3), "Chile", 0, 2)]

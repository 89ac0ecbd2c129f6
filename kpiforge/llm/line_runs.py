"""Removal of runs of lines that repeat earlier text, found by hashes of runs of lines.

A run counts from MIN_WORDS words on. From every line, the run that just reaches them is taken
forwards and backwards. These short runs cover any longer one, so a line belongs to a repeated
run exactly if one of its short runs has an earlier copy. Each is compared with its own first
place, whatever else its lines stand beside elsewhere.

First means least by document id (null first), text hash and line. Lines without a word are
passed over and stay. A word ends at a space. Null texts stay null, and rows that agree in
id and text are treated as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import new_work_dir
from kpiforge.sources.tables import read_table

MIN_WORDS = 50
DOCUMENT = ("__doc", "__text")


def short_runs(docs: DataFrame) -> DataFrame:
    """The runs from ``line`` to ``last`` that just reach MIN_WORDS words, with a hash of their lines."""
    words = lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1
    lines = (
        docs.select(F.col("doc_id").alias("__doc"), F.xxhash64("text").alias("__text"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select(*DOCUMENT, "line", F.trim("content").alias("content"))
        .where("content != ''")
        .select(*DOCUMENT, "line", F.xxhash64("content").alias("hash"), words(F.col("content")).cast("long").alias("words"))
        .dropDuplicates([*DOCUMENT, "line"])
    )
    document = Window.partitionBy(*DOCUMENT)
    forwards = document.orderBy("start").rangeBetween(0, MIN_WORDS - 1)
    backwards = document.orderBy("end").rangeBetween(1 - MIN_WORDS, 0)
    run = lambda span: F.struct(
        F.min("line").over(span).alias("line"),
        F.max("line").over(span).alias("last"),
        F.sum("words").over(span).alias("words"),
        F.xxhash64(F.collect_list("hash").over(span)).alias("run"),
    )
    return (
        lines.withColumn("end", F.sum("words").over(document.orderBy("line")))
        .withColumn("start", F.col("end") - F.col("words"))
        .select(*DOCUMENT, run(forwards).alias("ahead"), run(backwards).alias("behind"))
        .select(*DOCUMENT, F.inline(F.array("ahead", "behind")))
        .where(F.col("words") >= MIN_WORDS)
        .dropDuplicates([*DOCUMENT, "line", "last"])
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document, the places of the lines that belong to a repeated run, blank lines between them included."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "lines")
    short_runs(docs).write.parquet(path)
    runs = spark.read.parquet(path)
    place = F.struct(*DOCUMENT, "line")
    sources = runs.groupBy("run", "words").agg(F.min(place).alias("source"), F.count("*").alias("places")).where("places > 1")
    return (
        runs.join(sources, ["run", "words"])
        .where(place != F.col("source"))
        .select(*DOCUMENT, F.explode(F.sequence("line", "last")).alias("line"))
        .groupBy(*DOCUMENT)
        .agg(F.collect_set("line").alias("__lines"))
    )


def remove_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``, and their number in ``n_removed_lines``."""
    found = repeated_lines(docs)
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__text"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line, place: (F.trim(line) == "") | ~F.array_contains("__lines", place))
    return (
        docs.join(found, same, "left")
        .withColumn("n_removed_lines", F.when(F.col("__lines").isNull(), 0).otherwise(F.size(lines) - F.size(left)).cast("long"))
        .withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .drop(*DOCUMENT, "__lines")
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the runs that repeat earlier ones."""
    return remove_repeated_runs(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

"""From raw documents to token ids: the stages that prepare a training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.bpe import encode_documents
from kpiforge.llm.decontamination import mark_contaminated
from kpiforge.llm.line_runs import remove_repeated_runs
from kpiforge.llm.near_duplicates import drop_near_duplicates
from kpiforge.llm.quality import drop_poor_quality
from kpiforge.session import new_work_dir
from kpiforge.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_poor_quality(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that repeat earlier text; those left empty go."""
    cut = remove_repeated_runs(docs).where("n_removed_lines = 0 OR trim(text) != ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    marked = mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.where("NOT contaminated").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, each checked to decode to its text."""
    encoded = encode_documents(docs)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("round_trip", same).drop("decoded")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each stage's result is stored and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

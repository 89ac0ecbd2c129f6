"""Reading an operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def federated_scan(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table (or a parenthesised, aliased query) of a database as a DataFrame.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel; filters and column
    selections applied to the result are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()

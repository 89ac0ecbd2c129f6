"""Tables that an incremental job adds to, batch by batch.

Each table is a folder with one ``batch=<id>`` folder per micro-batch. A batch that is run
again writes the same folders again, and reads only those of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def store_batch(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write what a batch adds to ``table``; returns it as stored."""
    path = f"{table}/batch={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def batches_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """What earlier batches have added, with their ``batch``."""
    return spark.read.parquet(table).where(F.col("batch") < batch_id)


def take_arrived_files(
    spark: SparkSession,
    schema: str,
    source: str,
    checkpoint: str,
    take: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Give all files that have arrived under ``source`` since the last run to ``take``, and stop.

    A later run with the same checkpoint goes on with new files; a new checkpoint needs new
    tables. All new files are one batch unless ``files_per_batch`` is given.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source).writeStream.foreachBatch(take)
    query = stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query

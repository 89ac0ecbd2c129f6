"""Naming the single output file of a Spark write."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def publish_single_file(spark: SparkSession, written_dir: str, target_file: str) -> None:
    """Move the one part file of ``written_dir`` (a folder this run wrote) to ``target_file``.

    An earlier file of that name is replaced in the same step. Uses the Hadoop file system
    of the path, so it works on any shared storage.
    """
    fs, jvm = _filesystem(spark, written_dir)
    parts = [s for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(written_dir)) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {written_dir}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(target_file)
    fs.mkdirs(target.getParent())
    overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    overwrite[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(parts[0].getPath(), target, overwrite)


def partition_values(spark: SparkSession, written_dir: str, column: str) -> list[str]:
    """Values of ``column`` among the partition folders of ``written_dir`` (a folder this run wrote)."""
    fs, jvm = _filesystem(spark, written_dir)
    prefix = f"{column}="
    names = [s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(written_dir)) if s.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))

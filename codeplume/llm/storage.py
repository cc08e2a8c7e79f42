"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from codeplume.session import fresh_folder

# Lets Spark delete the shuffle files of a finished write at once.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows that Spark hands to a Python function at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def cleaned_shuffles(spark: SparkSession):
    """Within this block, finished queries leave no shuffle files behind."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """From now on, the session's Python functions get few rows at a time, as whole texts take much memory on both sides."""
    spark.conf.set(BATCH_ROWS, str(min(rows, int(spark.conf.get(BATCH_ROWS, "10000")))))


# Folders of the tables written within each open block of temporary_tables, innermost last.
_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession):
    """Tables written within this block are removed at its end, but for those written with ``keep``."""
    _temporary.append([])
    try:
        yield
    finally:
        for folder in _temporary.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _new_folder(spark: SparkSession, name: str, keep: bool) -> str:
    path = fresh_folder(spark, name)
    # What an inner block keeps is temporary in the block around it.
    for folders in _temporary[: len(_temporary) - keep][-1:]:
        folders.append(path)
    return path


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Cuts the lineage so that a lost executor costs at most the current step,
    and frees the step's shuffle files before the next one starts.
    """
    spark = df.sparkSession
    path = _new_folder(spark, name, keep)
    with cleaned_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_in_turn(parts: Iterable[DataFrame], name: str, keep: bool = False) -> DataFrame:
    """Union of at least one table of the same columns, each written before the next is asked for."""
    path = None
    for df in parts:
        spark, schema = df.sparkSession, df.schema
        path = path or _new_folder(spark, name, keep)
        with cleaned_shuffles(spark):
            df.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")

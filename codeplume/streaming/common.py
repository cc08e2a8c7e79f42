"""Shared pieces of the streaming reports.

A streaming report reads its input table as a file stream, keeps its running
aggregate in Spark's state store (checkpointed), and after every micro-batch
writes the complete current result as a new table version
``<output>/v<batch id>``.  Writing a version is idempotent: a micro-batch
replayed after a failure rewrites the same version with the same rows.
Readers take the newest version that was written completely.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from codeplume.sources import tables

# Marker Spark writes into a folder once a job wrote it completely.
SUCCESS_MARKER = "_SUCCESS"


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` stored in ``folder``.

    Accepts both layouts: ``folder/name.parquet`` as one file (matched by
    name among the folder's files) or as a directory of part files.  The
    schema is taken from the files present now.
    """
    path = tables.table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def _hadoop_fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_directory(spark: SparkSession, location: str) -> bool:
    path, fs = _hadoop_fs(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def version_path(output: str, batch_id: int) -> str:
    return os.path.join(output, f"v{batch_id:012d}")


def versioned_writer(output: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing ``finish(batch)`` as version ``batch id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(version_path(output, batch_id))

    return write


def complete_versions(spark: SparkSession, output: str, before: int | None = None) -> list[str]:
    """Completely written version folders in order, or only those of batches earlier than ``before``.

    Listed through Hadoop's file system API, so the output may be on any
    file system the cluster can reach.
    """
    path, fs = _hadoop_fs(spark, output)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    end = None if before is None else os.path.basename(version_path(output, before))
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v") and (end is None or name < end) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
            done.append(name)
    return [f"{output.rstrip('/')}/{name}" for name in sorted(done)]


def latest_version(spark: SparkSession, output: str, before: int | None = None) -> str | None:
    """Newest completely written version folder, or ``None``; with ``before``, the newest of the batches earlier than that."""
    return next(reversed(complete_versions(spark, output, before)), None)


def read_latest(spark: SparkSession, output: str, empty_schema) -> DataFrame:
    """The current result table of a streaming report."""
    path = latest_version(spark, output)
    if path is None:
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with the ``availableNow`` trigger has caught up."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))

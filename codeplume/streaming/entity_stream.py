"""The entity-export summary, maintained over a stream of export rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from codeplume.functions.numeric import num, percent, truncate_to_long
from codeplume.session import fresh_folder
from codeplume.sources import tables
from codeplume.streaming.common import read_latest, read_table_stream, run_available, versioned_writer

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("FileCount", T.LongType()),
        T.StructField("CountLineCode", T.LongType()),
        T.StructField("CountLine", T.LongType()),
        T.StructField("CountLineComment", T.LongType()),
        T.StructField("RatioCommentToCode", T.DoubleType()),
    ]
)


def running_sums(stream: DataFrame) -> DataFrame:
    """Running file-row count and untruncated line sums over all rows."""
    return stream.agg(
        F.count(F.when(F.col("Kind").contains("File"), F.lit(1))).alias("FileCount"),
        F.sum(num("CountLineCode")).alias("loc"),
        F.sum(num("CountLine")).alias("lines"),
        F.sum(num("CountLineComment")).alias("comment"),
    )


def finish(sums: DataFrame) -> DataFrame:
    """Truncate the sums and add the comment-to-code percentage."""
    s = sums.select(
        F.col("FileCount").cast("bigint").alias("FileCount"),
        truncate_to_long(F.col("loc")).alias("CountLineCode"),
        truncate_to_long(F.col("lines")).alias("CountLine"),
        truncate_to_long(F.col("comment")).alias("CountLineComment"),
    )
    return s.withColumn("RatioCommentToCode", percent(F.col("CountLineComment"), F.col("CountLineCode")))


def start(stream: DataFrame, checkpoint: str, output: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the summary row of ``stream`` into ``output``."""
    writer = (
        running_sums(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(versioned_writer(output, finish))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def und_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's entity export to completion; the summary row."""
    root = fresh_folder(spark, "stream-und-summary")
    stream = read_table_stream(spark, folder, tables.ENTITY_TABLE)
    run_available(start(stream, os.path.join(root, "checkpoint"), os.path.join(root, "result")))
    return read_latest(spark, os.path.join(root, "result"), RESULT_SCHEMA)

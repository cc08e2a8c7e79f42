"""Per-language code lines and shares, maintained over a stream of line-count rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from codeplume.functions.numeric import ratio_or_zero
from codeplume.plans.linecounts import counted_files
from codeplume.session import fresh_folder
from codeplume.sources import tables
from codeplume.streaming.common import read_latest, read_table_stream, run_available, versioned_writer

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("code", T.LongType()),
        T.StructField("share", T.DoubleType()),
    ]
)


def language_totals(stream: DataFrame) -> DataFrame:
    """Running code lines per language (total row ignored, null language its own group)."""
    return counted_files(stream).groupBy("language").agg(F.coalesce(F.sum("code"), F.lit(0)).cast("bigint").alias("code"))


def with_shares(totals: DataFrame) -> DataFrame:
    """Add each language's share of all code lines (a batch over the current totals)."""
    total = totals.select(F.sum("code")).scalar()
    return totals.select("language", "code", ratio_or_zero(F.col("code"), total).alias("share"))


def start(stream: DataFrame, checkpoint: str, output: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the per-language table of ``stream`` into ``output``."""
    writer = (
        language_totals(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(versioned_writer(output, with_shares))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def cloc_language_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's line-count table to completion; the per-language table."""
    root = fresh_folder(spark, "stream-cloc-language")
    stream = read_table_stream(spark, folder, tables.LINECOUNT_TABLE)
    run_available(start(stream, os.path.join(root, "checkpoint"), os.path.join(root, "result")))
    return read_latest(spark, os.path.join(root, "result"), RESULT_SCHEMA)

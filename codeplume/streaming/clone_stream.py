"""Per-file clone coverage, maintained while duplication reports arrive.

Both element tables are streamed and mapped to one row shape:

* a listed file adds its token total to ``(report, path)``;
* a duplication occurrence registers its path in the report and, when the
  duplication has at least ``MIN_LINES`` lines, adds its token interval,
  cut at token-bucket edges as in the batch report.

One streaming aggregation keeps, per ``(report, path)``, the summed totals
and, per ``(report, path, bucket, start)``, the longest interval.  Repeated
duplication rows therefore change nothing, repeated file rows add again, and
rows of one report may arrive in any order and batch.  After each
micro-batch the interval union of the current state is measured (the same
bounded-window plan as the batch report) and the per-file table is written
as a new version.  State and progress live in the checkpoint, so a restart
resumes exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from codeplume.functions.paths import DEFAULT_PREFIX
from codeplume.operators.coverage import PATH_KEYS, clone_ratio, element_rows, longest_pieces, path_tokens
from codeplume.session import fresh_folder
from codeplume.sources import tables
from codeplume.streaming.common import read_latest, read_table_stream, run_available, versioned_writer

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("File", T.StringType()),
        T.StructField("PmdTotalTokens", T.LongType()),
        T.StructField("PmdCloneTokensSum", T.LongType()),
        T.StructField("PmdCloneRatio", T.DoubleType()),
    ]
)


def start(
    files: DataFrame,
    duplications: DataFrame,
    checkpoint: str,
    output: str,
    prefix: str | None = DEFAULT_PREFIX,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the per-file clone table of the two streams into ``output``."""
    writer = (
        longest_pieces(element_rows(files, duplications), PATH_KEYS)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(versioned_writer(output, lambda state: clone_ratio(path_tokens(state), prefix)))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def clone_ratio_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's duplication element tables to completion; the per-file table."""
    root = fresh_folder(spark, "stream-clone-ratio")
    files = read_table_stream(spark, folder, tables.CPD_FILES_TABLE)
    dups = read_table_stream(spark, folder, tables.CPD_DUPLICATIONS_TABLE)
    run_available(start(files, dups, os.path.join(root, "checkpoint"), os.path.join(root, "result")))
    return read_latest(spark, os.path.join(root, "result"), RESULT_SCHEMA)

"""Change log of per-file clone coverage while duplication reports arrive.

Both element tables are streamed.  Reports are whole: all rows of one arrive in
the same micro-batch.  Those of a micro-batch count as arriving one after
another in the order of their names.

A micro-batch is measured like the batch report, per report and path in bounded
windows.  What each report adds to a file is then summed up in the order of the
reports, on top of the file's latest figures from the micro-batch before.  Only
files that a report adds or changes give a row in the log.

Each micro-batch writes its rows of the log, and then the latest row of every
file, as new table versions named by the batch.  After a stop, a restart repeats
at most the last micro-batch and rewrites the same versions from the same earlier
figures, so no row is lost or written twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from codeplume.functions.numeric import percent
from codeplume.functions.paths import DEFAULT_PREFIX, normalize_path
from codeplume.operators.coverage import PATH_KEYS, element_rows, longest_pieces, path_tokens
from codeplume.session import fresh_folder
from codeplume.sources import tables
from codeplume.streaming.common import complete_versions, latest_version, read_table_stream, run_available, version_path

CHANGES = "File string, change bigint, report string, PmdTotalTokens bigint, PmdCloneTokensSum bigint"

# Tables below the output folder: the log, and the latest row of every file.
LOG, LATEST = "changes", "files"


def changes_of(elements: DataFrame, latest: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Rows of the log for reports whose ``element_rows`` are given, after the ``latest`` row of every earlier file."""
    added = path_tokens(longest_pieces(elements, PATH_KEYS)).groupBy(normalize_path("path", prefix).alias("File"), "report")
    added = added.agg(F.sum("total_tokens").alias("tokens"), F.sum("clone_tokens").alias("covered"))
    known = latest.selectExpr("File", "CAST(NULL AS STRING) AS report", "PmdTotalTokens AS tokens", "PmdCloneTokensSum AS covered", "change AS step", "true AS known")
    rows = known.unionByName(added.selectExpr("*", "0L AS step", "false AS known"))
    order = "PARTITION BY File ORDER BY known DESC, report"
    so_far = f"OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    # A file's first report gives a row even if it adds no tokens.
    changed = f"tokens <> 0 OR covered <> 0 OR row_number() OVER ({order}) = 1"
    rows = rows.selectExpr("File", "report", "tokens", "covered", "known", f"IF(known, step, IF({changed}, 1L, 0L)) AS step")
    log = rows.selectExpr(
        "File",
        f"sum(step) {so_far} AS change",
        "report",
        f"sum(tokens) {so_far} AS PmdTotalTokens",
        f"sum(covered) {so_far} AS PmdCloneTokensSum",
        "NOT known AND step > 0 AS is_change",
    )
    return log.where("is_change").drop("is_change")


def _read(spark: SparkSession, versions: list[str]) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(*versions) if versions else spark.createDataFrame([], CHANGES)


def _latest(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    newest = latest_version(spark, os.path.join(output, LATEST), before)
    return _read(spark, [newest] if newest else [])


def _writer(output: str, prefix: str | None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function adding a micro-batch to the tables in ``output``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _latest(spark, output, batch_id)
        log = version_path(os.path.join(output, LOG), batch_id)
        changes_of(batch, before, prefix).write.mode("overwrite").parquet(log)
        rows = before.unionByName(_read(spark, [log])).groupBy("File").agg(F.expr("max_by(struct(*), change) AS row"))
        rows.select("row.*").write.mode("overwrite").parquet(version_path(os.path.join(output, LATEST), batch_id))

    return write


def start(
    files: DataFrame,
    duplications: DataFrame,
    checkpoint: str,
    output: str,
    prefix: str | None = DEFAULT_PREFIX,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start adding the changes of the two streams to the tables in the folder ``output``.

    Without ``processing_time`` the query stops when it has caught up.
    """
    writer = element_rows(files, duplications).writeStream.option("checkpointLocation", checkpoint).foreachBatch(_writer(output, prefix))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _with_ratio(rows: DataFrame) -> DataFrame:
    return rows.withColumn("PmdCloneRatio", percent(F.col("PmdCloneTokensSum"), F.col("PmdTotalTokens")))


def change_log(spark: SparkSession, output: str) -> DataFrame:
    """The log so far: per report and file, its figures after that report; ``change`` numbers a file's rows."""
    return _with_ratio(_read(spark, complete_versions(spark, os.path.join(output, LOG))))


def current_ratio(spark: SparkSession, output: str) -> DataFrame:
    """The per-file clone table as of the last report."""
    return _with_ratio(_latest(spark, output)).drop("change", "report")


def clone_ratio_stream_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's duplication element tables to completion; the change log."""
    root = fresh_folder(spark, "stream-clone-changes")
    files = read_table_stream(spark, folder, tables.CPD_FILES_TABLE)
    dups = read_table_stream(spark, folder, tables.CPD_DUPLICATIONS_TABLE)
    output = os.path.join(root, "result")
    run_available(start(files, dups, os.path.join(root, "checkpoint"), output))
    return change_log(spark, output).select("report", "File", "PmdTotalTokens", "PmdCloneTokensSum", "PmdCloneRatio")

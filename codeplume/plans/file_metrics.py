"""Directory-hierarchy report over entity file rows.

File rows with a usable path (non-empty, not hidden, inside a directory) are
rolled up the directory tree: one level-0 row over all of them and, for each
level up to a limit (8 unless configured), the sums per directory prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.numeric import num, truncate_to_long
from codeplume.functions.paths import DEFAULT_PREFIX, directory_of, is_hidden, normalize_path
from codeplume.operators.hierarchy import DEFAULT_MAX_LEVEL, directory_rollup
from codeplume.plans.entities import file_rows
from codeplume.sources import tables

# Name of the metrics source in the summary row.
SOURCE_NAME = "understand"

HIERARCHY_MEASURES = {"SourceLines": "SourceLines", "TotalLines": "TotalLines", "CommentLines": "CommentLines"}


def usable_file_rows(und: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """File rows with a non-empty, non-hidden path inside a directory.

    Columns: ``File, Dir, SourceLines, TotalLines, CommentLines`` (doubles).
    """
    f = normalize_path("File", prefix)
    rows = file_rows(und).select(
        f.alias("File"),
        num("CountLineCode").alias("SourceLines"),
        num("CountLine").alias("TotalLines"),
        num("CountLineComment").alias("CommentLines"),
    )
    rows = rows.where((F.col("File") != "") & ~is_hidden("File"))
    return rows.withColumn("Dir", directory_of("File")).where(F.col("Dir") != "")


def hierarchy_of(und: DataFrame, prefix: str | None = DEFAULT_PREFIX, max_level: int = DEFAULT_MAX_LEVEL) -> DataFrame:
    """``Level, Path, SourceLines, TotalLines, CommentLines, FileCount`` rollup."""
    return hierarchy_of_rows(usable_file_rows(und, prefix), max_level)


def hierarchy_of_rows(rows: DataFrame, max_level: int = DEFAULT_MAX_LEVEL) -> DataFrame:
    """The rollup of ``usable_file_rows``."""
    return directory_rollup(rows, "Dir", HIERARCHY_MEASURES, max_level)


def hierarchy_levels_of(und: DataFrame, limits: list[int], prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """The rollup under each of several level limits, told apart by ``max_level``.

    The deepest limit is rolled up once; the others have its upper levels.
    """
    tops = {limit: DEFAULT_MAX_LEVEL if limit < 0 else limit for limit in limits}
    wanted = ", ".join(f"struct({limit} AS max_level, {top} AS top)" for limit, top in tops.items())
    rows = hierarchy_of(und, prefix, max(tops.values()))
    listed = rows.selectExpr(f"inline(filter(array({wanted}), l -> l.top >= Level))", "*")
    return listed.drop("top")


def workbook_summary_of(
    und: DataFrame, prefix: str | None = DEFAULT_PREFIX, max_level: int = DEFAULT_MAX_LEVEL
) -> DataFrame:
    """One row: source name, level limit, usable rows and their line sums."""
    return workbook_summary_of_rows(usable_file_rows(und, prefix), max_level)


def workbook_summary_of_rows(rows: DataFrame, max_level: int = DEFAULT_MAX_LEVEL) -> DataFrame:
    """The summary of ``usable_file_rows``."""
    if max_level < 0:
        max_level = DEFAULT_MAX_LEVEL
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("Rows"),
        truncate_to_long(F.sum("SourceLines")).alias("TotalSourceLines"),
        truncate_to_long(F.sum("TotalLines")).alias("TotalLines"),
        truncate_to_long(F.sum("CommentLines")).alias("TotalCommentLines"),
    ).select(
        F.lit(SOURCE_NAME).alias("Source"),
        F.lit(max_level).cast("int").alias("MaxLevel"),
        "Rows",
        "TotalSourceLines",
        "TotalLines",
        "TotalCommentLines",
    )


def file_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Directory-hierarchy rollup of the folder's entity file rows."""
    return hierarchy_of(tables.entities(spark, folder))


def file_hierarchy_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup from the total alone (0) to every level (100), and under the usual limit (-1)."""
    return hierarchy_levels_of(tables.entities(spark, folder), [-1, 0, 3, 100])

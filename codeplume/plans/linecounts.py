"""Reports over the line-count table: summary, per-language shares and stacks,
and code lines per top directory and language.

The counter writes one total row with language ``SUM``; it is dropped
everywhere.  A null language is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.numeric import ratio_or_zero
from codeplume.functions.paths import DEFAULT_PREFIX, normalize_path, top_directory
from codeplume.sources import tables

# Language label of the counter's total row.
TOTAL_LABEL = "SUM"

LINE_TYPES = ["code", "comment", "blank"]


def counted_files(linecounts: DataFrame) -> DataFrame:
    """Rows other than the total row (null language kept)."""
    return linecounts.where(~F.col("language").eqNullSafe(TOTAL_LABEL))


def filtered_of(linecounts: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Filtered table: required columns checked, total row dropped, file names normalised."""
    tables.require_columns(linecounts, tables.LINECOUNT_REQUIRED, "line counts")
    return counted_files(linecounts).select(
        "language", normalize_path("filename", prefix).alias("filename"), "blank", "comment", "code"
    )


def summary_of(linecounts: DataFrame) -> DataFrame:
    """One row: code, comment and blank lines and counted files (0 when empty)."""
    return counted_files(linecounts).agg(
        F.coalesce(F.sum("code"), F.lit(0)).cast("bigint").alias("CountLineCode"),
        F.coalesce(F.sum("comment"), F.lit(0)).cast("bigint").alias("CountLineComment"),
        F.coalesce(F.sum("blank"), F.lit(0)).cast("bigint").alias("CountLineBlank"),
        F.count(F.lit(1)).cast("bigint").alias("Files"),
    )


def by_language_of(linecounts: DataFrame) -> DataFrame:
    """Per language: code lines and share of all code lines (donut data)."""
    kept = counted_files(linecounts)
    total = kept.select(F.sum("code")).scalar()
    per = kept.groupBy("language").agg(F.coalesce(F.sum("code"), F.lit(0)).cast("bigint").alias("code"))
    return per.select("language", "code", ratio_or_zero(F.col("code"), total).alias("share"))


def language_sums(linecounts: DataFrame) -> DataFrame:
    """Per language: summed code, comment and blank lines."""
    return counted_files(linecounts).groupBy("language").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in LINE_TYPES]
    )


def stacked_of(linecounts: DataFrame) -> DataFrame:
    """Long form ``language, type, lines`` of the per-language sums."""
    return language_sums(linecounts).unpivot("language", LINE_TYPES, "type", "lines")


def stacked100_of(linecounts: DataFrame) -> DataFrame:
    """Long form ``language, type, ratio``: each type's share of the language's lines."""
    sums = language_sums(linecounts)
    total = F.col("code") + F.col("comment") + F.col("blank")
    t = F.when(total == 0, F.lit(1)).otherwise(total).cast("double")
    shares = sums.select("language", *[(F.col(c) / t).alias(c) for c in LINE_TYPES])
    return shares.unpivot("language", LINE_TYPES, "type", "ratio")


def dir_language_pairs(linecounts: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Code lines per top directory and language."""
    kept = counted_files(linecounts).select(
        top_directory(normalize_path("filename", prefix)).alias("dir1"), "language", "code"
    )
    return kept.groupBy("dir1", "language").agg(F.coalesce(F.sum("code"), F.lit(0)).cast("bigint").alias("code"))


def dir_language_of(linecounts: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Code lines per (top directory, language) plus one total row per directory."""
    pairs = dir_language_pairs(linecounts, prefix)
    dirs = pairs.groupBy("dir1").agg(F.sum("code").cast("bigint").alias("code"))
    return pairs.select("dir1", "language", F.lit("language").alias("level"), "code").unionByName(
        dirs.select("dir1", F.lit(None).cast("string").alias("language"), F.lit("dir").alias("level"), "code")
    )


def cloc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row line-count summary."""
    return summary_of(tables.linecounts(spark, folder))


def cloc_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Code lines and share per language."""
    return by_language_of(tables.linecounts(spark, folder))


def cloc_stacked(spark: SparkSession, folder: str) -> DataFrame:
    """Code, comment and blank lines per language, long form."""
    return stacked_of(tables.linecounts(spark, folder))


def cloc_stacked100(spark: SparkSession, folder: str) -> DataFrame:
    """Per-language shares of code, comment and blank lines, long form."""
    return stacked100_of(tables.linecounts(spark, folder))


def cloc_dir_language(spark: SparkSession, folder: str) -> DataFrame:
    """Code lines per (top directory, language) with per-directory totals."""
    return dir_language_of(tables.linecounts(spark, folder))


def dir_language_sunburst(spark: SparkSession, folder: str) -> DataFrame:
    """Sunburst data: code lines per top directory and language."""
    return dir_language_pairs(tables.linecounts(spark, folder))

"""Reports over the duplication reports: coverage per report and file, per
normalised file, summary, treemap, distribution and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.paths import DEFAULT_PREFIX
from codeplume.operators import coverage, stats
from codeplume.operators.hierarchy import treemap_nodes
from codeplume.sources import tables

# Length of the clone top lists.
TOP_FILES = 30


def ratio_of(files: DataFrame, duplications: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Per normalised file: ``File, PmdTotalTokens, PmdCloneTokensSum, PmdCloneRatio``."""
    return coverage.clone_ratio(coverage.clone_tokens(files, duplications), prefix)


def treemap_of(ratio: DataFrame) -> DataFrame:
    """Treemap nodes: file tokens as area, token-weighted duplicated percentage as colour."""
    return treemap_nodes(ratio, F.col("File"), F.col("PmdTotalTokens"), F.col("PmdCloneRatio"))


def _ratio(spark: SparkSession, folder: str) -> DataFrame:
    return ratio_of(tables.cpd_files(spark, folder), tables.cpd_duplications(spark, folder))


def clone_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per report and raw path: listed tokens and distinct duplicated tokens."""
    return coverage.clone_tokens(tables.cpd_files(spark, folder), tables.cpd_duplications(spark, folder))


def clone_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised file: tokens, duplicated tokens and duplicated percentage."""
    return _ratio(spark, folder)


def clone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row duplication summary.

    Regrouping per normalised file does not change the sums, so they are
    taken over the per-report rows directly (one shuffle fewer).
    """
    tokens = coverage.clone_tokens(tables.cpd_files(spark, folder), tables.cpd_duplications(spark, folder))
    per_file_columns = tokens.select(
        F.col("total_tokens").alias("PmdTotalTokens"), F.col("clone_tokens").alias("PmdCloneTokensSum")
    )
    return coverage.clone_summary(per_file_columns)


def clone_treemap(spark: SparkSession, folder: str) -> DataFrame:
    """Directory treemap of file tokens coloured by duplicated percentage."""
    return treemap_of(_ratio(spark, folder))


def clone_ecdf(spark: SparkSession, folder: str) -> DataFrame:
    """Exact empirical distribution of the per-file duplicated percentage."""
    return stats.ecdf(_ratio(spark, folder).select("PmdCloneRatio"), "PmdCloneRatio")


def clone_ecdf_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the duplicated percentage on the grid 0, 1, ..., 100."""
    return stats.ecdf_on_grid(_ratio(spark, folder).select("PmdCloneRatio"), "PmdCloneRatio", 0.0, 100.0, 1.0)


def clone_top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The files with the most duplicated tokens."""
    return stats.top_n(_ratio(spark, folder), "PmdCloneTokensSum", TOP_FILES)


def clone_top_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The files with the highest duplicated percentage."""
    return stats.top_n(_ratio(spark, folder), "PmdCloneRatio", TOP_FILES)


def report_summary_of(files: DataFrame, duplications: DataFrame, min_lines: int = coverage.MIN_LINES) -> DataFrame:
    """Per duplication report: paths, tokens, duplicated tokens and duplications.

    ``paths`` counts the distinct raw paths the report registers (listed or
    seen in a duplication); ``total_tokens`` and ``clone_tokens`` add the
    per-path figures of ``clone_tokens``; ``clone_ratio`` is their percentage
    (0 without tokens); ``duplications`` counts the report's duplication rows
    and ``long_duplications`` those with at least ``min_lines`` lines.
    """
    per_path = coverage.clone_tokens(files, duplications, min_lines).groupBy("report").agg(
        F.count(F.lit(1)).alias("paths"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("clone_tokens").alias("clone_tokens"),
    )
    dups = duplications.groupBy("report").agg(
        F.count(F.lit(1)).alias("duplications"),
        F.count(F.when(F.col("lines") >= min_lines, F.lit(1))).alias("long_duplications"),
    )
    joined = per_path.join(dups, "report", "left")
    return joined.selectExpr(
        "report",
        "paths",
        "total_tokens",
        "clone_tokens",
        "CASE WHEN total_tokens != 0 THEN clone_tokens / total_tokens * 100D ELSE 0D END AS clone_ratio",
        "coalesce(duplications, 0) AS duplications",
        "coalesce(long_duplications, 0) AS long_duplications",
    )


def clone_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per duplication report: registered paths, tokens, duplicated tokens and duplications."""
    return report_summary_of(tables.cpd_files(spark, folder), tables.cpd_duplications(spark, folder))

"""Reports over the entity export: normalised table, kind splits, summary,
treemaps, per-file distributions and scatter data.

Functions named after a report take ``(spark, folder)`` and read the
``und_entities`` table of that folder; the ``*_of`` functions take
DataFrames and are what the report job composes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.numeric import num, num_sql, percent, truncate_to_long
from codeplume.functions.paths import (
    DEFAULT_PREFIX,
    directory_of,
    is_hidden,
    normalize_path,
    path_depth,
    top_directory,
)
from codeplume.operators import stats
from codeplume.operators.hierarchy import treemap_nodes
from codeplume.sources import tables

# Kind words of the three splits; a row belongs to each split whose word
# occurs in its Kind (case-sensitive), so to several or none.
KIND_SPLITS = ["File", "Function", "Class"]


def normalized_entities(und: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Every entity row with ``File`` and ``LongName`` normalised, all else unchanged.

    The known export columns come first; further columns of the export are
    kept after them as they are.
    """
    und = tables.conform_entities(und)
    cols = [normalize_path(c, prefix).alias(c) if c in ("File", "LongName") else F.col(c) for c in und.columns]
    return und.select(*cols)


def file_rows(und: DataFrame) -> DataFrame:
    """Entity rows whose Kind contains ``File``."""
    return und.where(F.col("Kind").contains("File"))


def kind_split_of(und: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """One row per (entity row, split it belongs to), with a leading ``split`` column."""
    norm = normalized_entities(und, prefix)
    splits = ", ".join(f"CASE WHEN contains(Kind, '{k}') THEN '{k}' END" for k in KIND_SPLITS)
    exploded = norm.select(F.expr(f"explode(array({splits}))").alias("split"), *tables.ENTITY_COLUMNS)
    return exploded.where("split IS NOT NULL")


def summary_of(und: DataFrame, file_rows_only: bool = False) -> DataFrame:
    """One row: file count, line sums, comment-to-code percentage.

    The line sums cover every entity row (files, functions, classes and
    other kinds, so nested entities are counted again); ``file_rows_only``
    restricts them to file rows.
    """
    if file_rows_only:
        und = file_rows(und)
    s = und.agg(
        F.count(F.when(F.col("Kind").contains("File"), F.lit(1))).alias("FileCount"),
        truncate_to_long(F.sum(num("CountLineCode"))).alias("CountLineCode"),
        truncate_to_long(F.sum(num("CountLine"))).alias("CountLine"),
        truncate_to_long(F.sum(num("CountLineComment"))).alias("CountLineComment"),
    )
    return s.select(
        F.col("FileCount").cast("bigint").alias("FileCount"),
        "CountLineCode",
        "CountLine",
        "CountLineComment",
        percent(F.col("CountLineComment"), F.col("CountLineCode")).alias("RatioCommentToCode"),
    )


def path_normalize_of(und: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Per distinct raw ``File``: normalised path, directory, hidden flag, top directory, depth."""
    raw = und.select(F.coalesce(F.col("File"), F.lit("")).alias("raw_file")).distinct()
    f = normalize_path("raw_file", prefix)
    return raw.select("raw_file", f.alias("File")).select(
        "raw_file",
        "File",
        directory_of("File").alias("Dir"),
        is_hidden("File").alias("hidden"),
        top_directory("File").alias("dir1"),
        path_depth("File").cast("int").alias("depth"),
    )


def file_metrics(und: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Entity file rows with normalised ``File``, ``Kind`` and numeric metrics."""
    rows = file_rows(und)
    if "RatioCommentToCountLine" in und.columns:
        # An export that carries the comment-to-line ratio is used as written.
        line_ratio = num("RatioCommentToCountLine")
    else:
        line_ratio = F.expr(
            f"CASE WHEN ({num_sql('CountLine')}) != 0 "
            f"THEN ({num_sql('CountLineComment')}) / ({num_sql('CountLine')}) * 100D ELSE 0D END"
        )
    return rows.select(
        normalize_path("File", prefix).alias("File"),
        "Kind",
        num("CountLineCode").alias("CountLineCode"),
        num("CountLine").alias("CountLine"),
        num("CountLineComment").alias("CountLineComment"),
        num("RatioCommentToCode").alias("RatioCommentToCode"),
        num("AvgCyclomatic").alias("AvgCyclomatic"),
        num("AvgEssential").alias("AvgEssential"),
        line_ratio.alias("RatioCommentToCountLine"),
    )


def scatter_of(und: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """One point per file row: code lines, complexity, comment lines, kind."""
    return scatter_of_metrics(file_metrics(und, prefix))


def scatter_of_metrics(metrics: DataFrame) -> DataFrame:
    """The scatter points of ``file_metrics``."""
    return metrics.select("File", "Kind", "CountLineCode", "AvgCyclomatic", "CountLineComment", "AvgEssential")


# Treemaps over file rows: name -> (size column, colour expression).
TREEMAPS = {
    "loc_comment": ("CountLineCode", "RatioCommentToCode"),
    "loc_cyclomatic": ("CountLineCode", "AvgCyclomatic"),
    "loc_essential": ("CountLineCode", "AvgEssential"),
    "line_comment": ("CountLine", None),
}


def treemap_columns(which: str) -> list[list[str]]:
    """Columns of an export that a treemap needs; any one of the lists will do."""
    size, colour = TREEMAPS[which]
    return [["Kind", "File", size, c] for c in ([colour] if colour else ["CountLineComment", "RatioCommentToCountLine"])]


def treemap_of(und: DataFrame, which: str, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Directory treemap node table of file rows for one of ``TREEMAPS``."""
    return treemap_of_metrics(file_metrics(und, prefix), which)


def treemap_of_metrics(metrics: DataFrame, which: str) -> DataFrame:
    """The treemap of ``file_metrics``; ``line_comment`` colours by comment lines per total line in percent."""
    size_col, colour_col = TREEMAPS[which]
    colour = F.col(colour_col or "RatioCommentToCountLine")
    return treemap_nodes(metrics, F.col("File"), F.col(size_col), colour)


def values_of(und: DataFrame, column: str) -> DataFrame:
    """``x = num(column)`` for every entity file row."""
    return file_rows(und).select(num(column).alias("x"))


# -- reports over a folder of tables ------------------------------------------------


def und_kind_split(spark: SparkSession, folder: str) -> DataFrame:
    """Entity rows split by kind word (File, Function, Class), with normalised paths."""
    return kind_split_of(tables.entities(spark, folder))


def und_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the entity export."""
    return summary_of(tables.entities(spark, folder))


def path_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised path facts for every distinct raw ``File`` value."""
    return path_normalize_of(tables.entities(spark, folder))


def und_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter points of entity file rows."""
    return scatter_of(tables.entities(spark, folder))


def und_treemap_loc_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Treemap: code lines as area, comment-to-code ratio as colour."""
    return treemap_of(tables.entities(spark, folder), "loc_comment")


def und_treemap_loc_cyclomatic(spark: SparkSession, folder: str) -> DataFrame:
    """Treemap: code lines as area, mean cyclomatic complexity as colour."""
    return treemap_of(tables.entities(spark, folder), "loc_cyclomatic")


def und_treemap_loc_essential(spark: SparkSession, folder: str) -> DataFrame:
    """Treemap: code lines as area, mean essential complexity as colour."""
    return treemap_of(tables.entities(spark, folder), "loc_essential")


def und_treemap_line_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Treemap: total lines as area, comment lines per line (percent) as colour."""
    return treemap_of(tables.entities(spark, folder), "line_comment")


def loc_box(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box statistics of code lines over file rows."""
    return stats.box_stats(values_of(tables.entities(spark, folder), "CountLineCode"), "x")


def loc_box_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of code lines with sketch quartiles, for very large exports."""
    return stats.box_stats_approx(values_of(tables.entities(spark, folder), "CountLineCode"), "x")


def cyclomatic_box(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box statistics of mean cyclomatic complexity over file rows."""
    return stats.box_stats(values_of(tables.entities(spark, folder), "AvgCyclomatic"), "x")


def essential_violin(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics and outlier count of mean essential complexity (violin data)."""
    return stats.box_stats(values_of(tables.entities(spark, folder), "AvgEssential"), "x")


def cyclomatic_hist(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty-bin histogram of mean cyclomatic complexity over file rows."""
    return stats.histogram(values_of(tables.entities(spark, folder), "AvgCyclomatic"), "x")


def comment_ratio_hist(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty-bin histogram of the comment-to-code ratio over file rows."""
    return stats.histogram(values_of(tables.entities(spark, folder), "RatioCommentToCode"), "x")


def essential_hist(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty-bin histogram of mean essential complexity (the violin's density outline)."""
    return stats.histogram(values_of(tables.entities(spark, folder), "AvgEssential"), "x")


def loc_cyclomatic_density(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty-by-sixty density grid of code lines against mean cyclomatic complexity."""
    m = file_metrics(tables.entities(spark, folder))
    return stats.histogram_2d(m, "CountLineCode", "AvgCyclomatic")

"""Reports over the merged entity/clone table: listings, sums, top lists,
per-directory figures, correlations and risk.

Row-level outputs use ``merged_rows``; sums and means per directory use the
per-file pre-aggregated form ``merged_by_file`` (see ``operators.merge``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.numeric import truncate_to_long
from codeplume.functions.paths import DEFAULT_PREFIX, top_directory
from codeplume.session import materialize
from codeplume.operators import stats
from codeplume.operators.hierarchy import two_level_nodes
from codeplume.operators.merge import (
    entity_file_rows,
    merged_by_file,
    merged_rows,
    numbers_of,
    numeric_merged_rows,
    risk_score,
)
from codeplume.plans.clones import ratio_of
from codeplume.sources import tables

# Length of the merged top lists and of the risk ranking.
TOP_ROWS = 30
RISK_ROWS = 40

# Metrics of the correlation matrix, in display order.
CORRELATION_METRICS = [
    "CountLineCode",
    "AvgCyclomatic",
    "AvgEssential",
    "RatioCommentToCode",
    "PmdCloneRatio",
    "PmdCloneTokensSum",
]

# Per-directory figures: name -> (how, column of merged_by_file).
DIRECTORY_FIGURES = {
    "CountLineCode": "sum",
    "AvgCyclomatic": "mean",
    "AvgEssential": "mean",
    "RatioCommentToCode": "mean",
    "PmdCloneRatio": "mean",
    "PmdCloneTokensSum": "sum",
}

# Figures on the radar chart.
RADAR_FIGURES = ["CountLineCode", "AvgCyclomatic", "AvgEssential", "RatioCommentToCode", "PmdCloneRatio"]

# Directories on the radar chart: the first ones in name order.
RADAR_DIRECTORIES = 8

# Risk quantile above which a merged row counts as high risk.
HIGH_RISK_QUANTILE = 0.9


class Merge:
    """The two inputs of the merged table, built once per report.

    Row-level outputs join the entity rows to a written clone table
    (``written`` says that ``ratio`` is one): only then can adaptive execution
    split a file that has very many entity rows.
    """

    def __init__(self, file_rows: DataFrame, ratio: DataFrame, written: bool = False):
        self.file_rows = file_rows
        self.ratio = ratio
        self.written = written
        self.kept: tuple[DataFrame, DataFrame] | None = None

    def keep(self, write: Callable[[DataFrame], DataFrame], rows: DataFrame | None = None) -> "Merge":
        """Merge once for many reports: ``write`` stores both forms and returns them as read back.

        ``rows`` are those of ``rows()``, if they are written already.
        """
        self.kept = write(self.numeric_rows() if rows is None else numbers_of(rows)), write(self.by_file())
        return self

    def clone_table(self) -> DataFrame:
        if not self.written:
            self.ratio, self.written = materialize(self.ratio, "clone-ratio"), True
        return self.ratio

    @classmethod
    def of(cls, entities: DataFrame, files: DataFrame, duplications: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> "Merge":
        """From the raw entity export and the two duplication element tables."""
        return cls(entity_file_rows(entities, prefix), ratio_of(files, duplications, prefix))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Merge":
        return cls.of(tables.entities(spark, folder), tables.cpd_files(spark, folder), tables.cpd_duplications(spark, folder))

    def rows(self) -> DataFrame:
        return merged_rows(self.file_rows, self.clone_table())

    def numeric_rows(self) -> DataFrame:
        return self.kept[0] if self.kept else numeric_merged_rows(self.file_rows, self.clone_table())

    def by_file(self) -> DataFrame:
        return self.kept[1] if self.kept else merged_by_file(self.file_rows, self.ratio)


def summary_of(m: Merge) -> DataFrame:
    """One row of truncated sums over all merged rows."""
    per = m.by_file()
    cols = ["CountLineCode", "CountLine", "CountLineComment", "PmdTotalTokens", "PmdCloneTokensSum"]
    return per.agg(*[truncate_to_long(F.sum(c)).alias(c) for c in cols])


def directory_metrics_of(m: Merge) -> DataFrame:
    """Per top directory: sums and means over its merged rows (unmatched sides as 0)."""
    per = m.by_file().select(top_directory("File").alias("dir1"), "rows", *DIRECTORY_FIGURES)
    by_dir = per.groupBy("dir1").agg(F.sum("rows").alias("_rows"), *[F.sum(c).alias(c) for c in DIRECTORY_FIGURES])
    figures = [
        f"CAST({c} AS DOUBLE) AS {c}" if how == "sum" else f"CASE WHEN _rows > 0 THEN {c} / _rows ELSE 0D END AS {c}"
        for c, how in DIRECTORY_FIGURES.items()
    ]
    return by_dir.selectExpr("dir1", *figures)


def _long_form(wide: DataFrame, figures: list[str]) -> DataFrame:
    return wide.unpivot("dir1", figures, "metric", "value")


def heatmap_of(m: Merge) -> DataFrame:
    """Per-directory figures in long form ``dir1, metric, value``."""
    return _long_form(directory_metrics_of(m), list(DIRECTORY_FIGURES))


def radar_of(m: Merge) -> DataFrame:
    """Five figures for the first directories in name order, long form."""
    first = directory_metrics_of(m).orderBy("dir1").limit(RADAR_DIRECTORIES)
    return _long_form(first, RADAR_FIGURES)


def _per_file_nodes(m: Merge, weighted: str | None) -> DataFrame:
    per = m.by_file().select(
        top_directory("File").alias("dir1"), "File", F.col("CountLineCode").alias("loc"), "loc_x_clone", "loc_x_comment"
    )
    return two_level_nodes(per, "loc", weighted)


def dir_file_treemap_clone_of(m: Merge) -> DataFrame:
    """Two-level treemap: code lines as area, line-weighted duplicated percentage as colour."""
    return _per_file_nodes(m, "loc_x_clone")


def dir_file_treemap_comment_of(m: Merge) -> DataFrame:
    """Two-level treemap: code lines as area, line-weighted comment ratio as colour."""
    return _per_file_nodes(m, "loc_x_comment")


def dir_file_sunburst_of(m: Merge) -> DataFrame:
    """Two-level sunburst of code lines."""
    return _per_file_nodes(m, None)


def bubble_of(m: Merge) -> DataFrame:
    """Per merged row: code lines, duplicated percentage, duplicated tokens."""
    return m.numeric_rows().select("File", "CountLineCode", "PmdCloneRatio", "PmdCloneTokensSum")


def correlation_of(m: Merge) -> DataFrame:
    """Pearson matrix of the six file metrics over merged rows."""
    return stats.pearson_matrix(m.numeric_rows(), CORRELATION_METRICS)


def top_of(m: Merge, metric: str) -> DataFrame:
    """The merged rows with the highest ``metric`` (ties by File)."""
    return stats.top_n(m.numeric_rows(), metric, TOP_ROWS).select("rank", "File", metric)


def scored_rows(m: Merge) -> DataFrame:
    """Numeric merged rows with ``risk_score``."""
    return m.numeric_rows().withColumn("risk_score", risk_score())


def written_scored_rows(m: Merge) -> DataFrame:
    """``scored_rows`` from a written table, for reports that read them several times."""
    scored = scored_rows(m).select("File", "CountLineCode", "AvgCyclomatic", "risk_score")
    return scored if m.kept else materialize(scored, "scored-merge")


def risk_rank_of(m: Merge) -> DataFrame:
    """The merged rows with the highest risk score."""
    return stats.top_n(scored_rows(m), "risk_score", RISK_ROWS).select("rank", "File", "risk_score")


def _quadrant(scored: DataFrame, loc_median: Column, risk_median: Column) -> DataFrame:
    high = (F.col("CountLineCode") >= loc_median) & (F.col("risk_score") >= risk_median)
    return scored.select(
        "File",
        "CountLineCode",
        "risk_score",
        F.when(high, F.lit("High-High")).otherwise(F.lit("Other")).alias("quadrant"),
    )


def risk_quadrant_of(m: Merge) -> DataFrame:
    """Quadrant per merged row, split at the exact medians."""
    scored = written_scored_rows(m)
    loc, risk = (stats.exact_quantiles(scored, c, [0.5])["q"][0] for c in ("CountLineCode", "risk_score"))
    return _quadrant(scored, loc, risk)


def risk_quadrant_approx_of(m: Merge, accuracy: int = 10000) -> DataFrame:
    """Quadrant per merged row, split at sketch medians (fixed memory)."""
    scored = written_scored_rows(m)
    medians = scored.select(
        F.struct(
            F.percentile_approx("CountLineCode", 0.5, accuracy).cast("double").alias("loc"),
            F.percentile_approx("risk_score", 0.5, accuracy).cast("double").alias("risk"),
        ).alias("m")
    ).scalar()
    return _quadrant(scored, medians["loc"], medians["risk"])


def _kpi(scored: DataFrame, threshold: Column) -> DataFrame:
    agg = scored.agg(
        F.coalesce(F.sum("CountLineCode"), F.lit(0.0)).alias("total_loc"),
        F.avg("AvgCyclomatic").alias("avg_cyclomatic"),
        F.count(F.when(F.col("risk_score") > threshold, F.lit(1))).cast("double").alias("high_risk_files"),
    )
    return agg.unpivot([], ["total_loc", "avg_cyclomatic", "high_risk_files"], "metric", "value")


def risk_kpi_of(m: Merge) -> DataFrame:
    """Total code lines, mean cyclomatic complexity, rows above the exact 0.9 risk quantile."""
    scored = written_scored_rows(m)
    q = stats.exact_quantiles(scored, "risk_score", [HIGH_RISK_QUANTILE])["q"][0]
    return _kpi(scored, q)


def risk_kpi_approx_of(m: Merge, accuracy: int = 10000) -> DataFrame:
    """Headline figures with a sketch 0.9 risk quantile."""
    scored = written_scored_rows(m)
    q = scored.select(F.percentile_approx("risk_score", HIGH_RISK_QUANTILE, accuracy).cast("double")).scalar()
    return _kpi(scored, q)


# -- reports over a folder of tables ------------------------------------------------


def und_clone_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of entity file rows with per-file clone figures."""
    return Merge.from_folder(spark, folder).rows()


def merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row sums over the merged table."""
    return summary_of(Merge.from_folder(spark, folder))


def merge_top_loc(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows with the most code lines."""
    return top_of(Merge.from_folder(spark, folder), "CountLineCode")


def merge_top_cyclomatic(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows with the highest mean cyclomatic complexity."""
    return top_of(Merge.from_folder(spark, folder), "AvgCyclomatic")


def merge_top_essential(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows with the highest mean essential complexity."""
    return top_of(Merge.from_folder(spark, folder), "AvgEssential")


def clone_bubble(spark: SparkSession, folder: str) -> DataFrame:
    """Bubble data: code lines against duplicated percentage, sized by duplicated tokens."""
    return bubble_of(Merge.from_folder(spark, folder))


def metric_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation matrix of six file metrics."""
    return correlation_of(Merge.from_folder(spark, folder))


def dir_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per top directory: summed and mean figures."""
    return directory_metrics_of(Merge.from_folder(spark, folder))


def dir_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Directory-by-metric heatmap data."""
    return heatmap_of(Merge.from_folder(spark, folder))


def dir_radar(spark: SparkSession, folder: str) -> DataFrame:
    """Radar data for the first directories in name order."""
    return radar_of(Merge.from_folder(spark, folder))


def dir_file_treemap_clone(spark: SparkSession, folder: str) -> DataFrame:
    """Two-level treemap coloured by duplicated percentage."""
    return dir_file_treemap_clone_of(Merge.from_folder(spark, folder))


def dir_file_treemap_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Two-level treemap coloured by comment ratio."""
    return dir_file_treemap_comment_of(Merge.from_folder(spark, folder))


def dir_file_sunburst(spark: SparkSession, folder: str) -> DataFrame:
    """Two-level sunburst of code lines."""
    return dir_file_sunburst_of(Merge.from_folder(spark, folder))


def risk_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows with the highest risk score."""
    return risk_rank_of(Merge.from_folder(spark, folder))


def risk_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    """Priority quadrant per merged row (exact medians)."""
    return risk_quadrant_of(Merge.from_folder(spark, folder))


def risk_quadrant_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Priority quadrant per merged row (sketch medians)."""
    return risk_quadrant_approx_of(Merge.from_folder(spark, folder))


def risk_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures with the exact 0.9 risk quantile."""
    return risk_kpi_of(Merge.from_folder(spark, folder))


def risk_kpi_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures with a sketch 0.9 risk quantile."""
    return risk_kpi_approx_of(Merge.from_folder(spark, folder))

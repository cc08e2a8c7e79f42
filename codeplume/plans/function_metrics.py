"""Function-metrics report: function rows with path levels, per-path means,
value distributions and a summary.

Function rows are entity rows whose Kind contains ``Function`` with a
non-empty, non-hidden normalised path.  Their path is split into sixteen
level columns, which is also the grouping key of the per-path means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeplume.functions.numeric import num, round_half_even
from codeplume.functions.paths import DEFAULT_PREFIX, is_hidden, level_columns, normalize_path
from codeplume.sources import tables

# Number of path-level columns.
LEVELS = 16
LEVEL_NAMES = [f"Level{i}" for i in range(LEVELS)]

# Function metrics and the names of their per-path means.
FUNCTION_METRICS = ["MaxNesting", "Cyclomatic", "Essential"]

# Functions listed for every top directory.
HOTSPOTS = 30


def function_rows(und: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Function rows: ``Kind, Name, File, LongName``, numeric metrics, ``Level0..15``."""
    und = tables.conform_entities(und)
    rows = und.where(F.col("Kind").contains("Function")).select(
        "Kind",
        "Name",
        normalize_path("File", prefix).alias("File"),
        normalize_path("LongName", prefix).alias("LongName"),
        *[num(c).alias(c) for c in FUNCTION_METRICS],
    )
    rows = rows.where((F.col("File") != "") & ~is_hidden("File"))
    return rows.select("*", *level_columns("File", LEVELS))


def file_sums(functions: DataFrame) -> DataFrame:
    """Per ``File``: its function ``rows`` and the sums of their metrics.

    Levels follow from the file, so the reports by level group these few rows
    instead of every function.
    """
    return functions.groupBy("File").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in FUNCTION_METRICS])


def level_agg_of(functions: DataFrame) -> DataFrame:
    """Per distinct level tuple: function count and rounded metric means."""
    return level_agg_of_files(file_sums(functions))


def level_agg_of_files(sums: DataFrame) -> DataFrame:
    """``level_agg_of`` from ``file_sums``."""
    return sums.select("*", *level_columns("File", LEVELS)).groupBy(*LEVEL_NAMES).agg(
        F.sum("rows").alias("FunctionCount"),
        *[round_half_even(F.sum(c) / F.sum("rows"), 3).alias(f"{c}_Avg") for c in FUNCTION_METRICS],
    )


def distribution_of(functions: DataFrame, metric: str) -> DataFrame:
    """Rounded (half-even) metric value to number of function rows."""
    v = F.rint(F.col(metric)).cast("bigint")
    return functions.groupBy(v.alias(metric)).agg(F.count(F.lit(1)).alias("Count"))


def hotspots_of(functions: DataFrame, most: int = HOTSPOTS) -> DataFrame:
    """The most complex functions of every top directory: ``directory, File, LongName, Cyclomatic, rank``.

    Rows of the same file and name are one function, with their largest
    complexity.  Functions of equal complexity share a rank, so a directory can
    have more than ``most``.
    """
    per = functions.groupBy(F.col("Level0").alias("directory"), "File", "LongName").agg(F.max("Cyclomatic").alias("Cyclomatic"))
    rank = F.rank().over(Window.partitionBy("directory").orderBy(F.desc("Cyclomatic")))
    return per.withColumn("rank", rank).where(F.col("rank") <= most).withColumn("rank", F.col("rank").cast("bigint"))


def summary_of(functions: DataFrame) -> DataFrame:
    """One row: rows, exact distinct files and top-level parts, metric means."""
    return summary_of_files(file_sums(functions))


def summary_of_files(sums: DataFrame) -> DataFrame:
    """``summary_of`` from ``file_sums``."""
    return sums.select("*", *level_columns("File", 1)).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("Rows"),
        F.count("File").cast("bigint").alias("UniqueFiles"),
        F.countDistinct("Level0").cast("bigint").alias("UniqueLevel0"),
        *[(F.sum(c) / F.sum("rows")).alias(f"{c}Mean") for c in FUNCTION_METRICS],
    )


def summary_approx_of(functions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Summary with HyperLogLog++ distinct counts (fixed memory per task)."""
    return functions.agg(
        F.count(F.lit(1)).cast("bigint").alias("Rows"),
        F.approx_count_distinct("File", rsd).cast("bigint").alias("UniqueFiles"),
        F.approx_count_distinct("Level0", rsd).cast("bigint").alias("UniqueLevel0"),
        *[F.avg(c).alias(f"{c}Mean") for c in FUNCTION_METRICS],
    )


def func_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Function rows with sixteen path-level columns and numeric metrics."""
    return function_rows(tables.entities(spark, folder))


def func_level_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Function count and rounded metric means per path."""
    return level_agg_of(function_rows(tables.entities(spark, folder)))


def func_dist_maxnesting(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of rounded function MaxNesting values."""
    return distribution_of(function_rows(tables.entities(spark, folder)), "MaxNesting")


def func_dist_cyclomatic(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of rounded function Cyclomatic values."""
    return distribution_of(function_rows(tables.entities(spark, folder)), "Cyclomatic")


def func_dist_essential(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of rounded function Essential values."""
    return distribution_of(function_rows(tables.entities(spark, folder)), "Essential")


def func_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """One-row function summary with approximate distinct counts."""
    return summary_approx_of(function_rows(tables.entities(spark, folder)))


def func_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The most complex functions of every top directory."""
    return hotspots_of(function_rows(tables.entities(spark, folder)))

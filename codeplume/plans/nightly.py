"""The nightly job: run the report, add its figures to the metric history, and
tell whether they lie within the limits of the earlier nights.

The history is a versioned table.  A run reads the newest complete version and
writes the next one, so the table can be input and output at once, and a run that
breaks off leaves the old version in force.  A date's rows are replaced, so
running a night again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.numeric import num
from codeplume.operators.coverage import clone_summary
from codeplume.plans.clones import ratio_of
from codeplume.plans.entities import file_rows
from codeplume.plans.report import ReportConfig, ReportOutcome, run_report
from codeplume.session import fresh_folder
from codeplume.sources import tables
from codeplume.sources.tables import HISTORY_METRICS
from codeplume.streaming.common import latest_version, version_path

# The night after the last one of a stored history that ends with 2025.
NEXT_NIGHT = "2026-01-01"


def figures_of(entities: DataFrame, summary: DataFrame, date: str) -> DataFrame:
    """One history row: code lines and mean complexity of the entity file rows, and the summary's ``CloneRatio``."""
    figures = file_rows(entities).agg(
        F.coalesce(F.sum(num("CountLineCode")), F.lit(0.0)).alias("CountLineCode"), F.avg(num("AvgCyclomatic")).alias("AvgCyclomatic")
    )
    return figures.select(F.lit(date).alias("date"), *HISTORY_METRICS[:2], summary.select("CloneRatio").scalar().alias("PmdCloneRatio"))


def with_night(history: DataFrame, night: DataFrame, date: str) -> DataFrame:
    """``history`` with ``night`` in place of the rows of exactly that date text."""
    kept = history.where(~F.col("date").eqNullSafe(date)).select("date", *[F.col(c).cast("double").alias(c) for c in HISTORY_METRICS])
    return kept.unionByName(night)


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of a history table; ``None`` if there is none yet."""
    version = latest_version(spark, table)
    return spark.read.parquet(version) if version else None


def add_night(spark: SparkSession, table: str, night: DataFrame, date: str, earlier: DataFrame | None = None) -> DataFrame:
    """Write the next version of the history table ``table`` with the row ``night``; the new history.

    ``earlier`` is the history to begin with while the table has no version.
    """
    version = latest_version(spark, table)
    history = spark.read.parquet(version) if version else earlier
    new = night if history is None else with_night(history, night, date)
    path = version_path(table, int(os.path.basename(version)[1:]) + 1 if version else 0)
    # An incomplete version of a run that broke off is written anew.
    new.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def within_limits(history: DataFrame, date: str, sigmas: float = 2.0) -> DataFrame:
    """Whether each metric of ``date`` lies within the control limits of the other dates.

    ``metric, value, lower, upper, status``; the limits are the mean minus and
    plus ``sigmas`` sample standard deviations, null with fewer than two values.
    ``status`` is ``inside``, ``below``, ``above``, or ``unknown`` without a value or limits.
    """
    long = history.unpivot("date", HISTORY_METRICS, "metric", "x")
    own = F.col("date") == date
    earlier = F.when(~own, F.col("x"))
    figures = long.groupBy("metric").agg(
        F.max(F.when(own, F.col("x"))).alias("value"), F.avg(earlier).alias("mean"), F.when(F.count(earlier) >= 2, F.stddev_samp(earlier)).alias("std")
    )
    limits = figures.selectExpr("metric", "value", f"mean - {float(sigmas)}D * std AS lower", f"mean + {float(sigmas)}D * std AS upper")
    status = "CASE WHEN value IS NULL OR lower IS NULL THEN 'unknown' WHEN value < lower THEN 'below' WHEN value > upper THEN 'above' ELSE 'inside' END"
    return limits.selectExpr("*", f"{status} AS status")


def run_night(spark: SparkSession, config: ReportConfig, table: str, date: str) -> tuple[ReportOutcome, DataFrame]:
    """Run the report of ``config``, add its figures to the history table ``table``, and check them.

    The figures come from the tables that the report wrote.  Raises if a task they need did not succeed.
    """
    outcome = run_report(spark, config)
    failed = [r.message for r in outcome.results if r.name in ("und", "pmd") and not (r.executed and r.success)]
    if failed or not outcome.results:
        raise RuntimeError("the report has no figures for the history: " + "; ".join(failed or outcome.warnings))
    read = lambda name: spark.read.parquet(os.path.join(config.output, name))
    night = figures_of(read("und/und_file"), read("pmd/pmd_clone_ratio_summary"), date)
    earlier = spark.read.parquet(config.history) if config.history else None
    return outcome, within_limits(add_night(spark, table, night, date, earlier), date)


def history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's history with the figures of its tables as the next night, written as a new history table."""
    ratio = ratio_of(tables.cpd_files(spark, folder), tables.cpd_duplications(spark, folder))
    night = figures_of(tables.entities(spark, folder), clone_summary(ratio), NEXT_NIGHT)
    return add_night(spark, fresh_folder(spark, "metric-history"), night, NEXT_NIGHT, tables.history(spark, folder))


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whole nightly job over the folder's tables; the night's figures and whether they are within limits."""
    config = ReportConfig.for_folder(folder, fresh_folder(spark, "report"))
    return run_night(spark, config, fresh_folder(spark, "metric-history"), NEXT_NIGHT)[1]

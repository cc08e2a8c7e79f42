"""Reports over the nightly metric history: trend lines, control limits and
day-to-day change of code lines.

Dates are kept as text and ordered as text (code-point order), exactly as
the history file writes them.  The history has one row per nightly run, so
it stays small however large the repository grows; the ordered window of
``loc_delta`` runs over it in one partition by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeplume.operators import stats
from codeplume.sources import tables
from codeplume.sources.tables import HISTORY_METRICS


def trend_of(history: DataFrame) -> DataFrame:
    """``date, metric, value`` per history row and non-null metric, in date-text order."""
    long = history.select("date", *[F.col(c).cast("double").alias(c) for c in HISTORY_METRICS]).unpivot(
        "date", HISTORY_METRICS, "metric", "value"
    )
    return long.where(F.col("value").isNotNull()).orderBy("date", "metric")


def control_chart_of(history: DataFrame) -> DataFrame:
    """Mean and two-sigma limits of mean cyclomatic complexity."""
    return stats.control_limits(history.select(F.col("AvgCyclomatic").cast("double").alias("x")), "x")


def delta_of(history: DataFrame) -> DataFrame:
    """``seq, date, CountLineCode, delta``: change from the previous row in date-text order."""
    order = Window.orderBy(F.col("date").asc(), F.col("CountLineCode").asc_nulls_first())
    loc = F.col("CountLineCode").cast("double")
    rows = history.select("date", loc.alias("CountLineCode"))
    prev = F.lag("CountLineCode").over(order)
    return rows.select(
        F.row_number().over(order).cast("bigint").alias("seq"),
        "date",
        "CountLineCode",
        F.coalesce(F.col("CountLineCode") - prev, F.lit(0.0)).alias("delta"),
    )


def history_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trend lines of the three history metrics."""
    return trend_of(tables.history(spark, folder))


def control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Control limits of mean cyclomatic complexity."""
    return control_chart_of(tables.history(spark, folder))


def loc_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Change of code lines between consecutive history rows."""
    return delta_of(tables.history(spark, folder))

"""Audit of the entity export's metric cells.

Reports read a metric cell that is no number as 0.  The audit counts, per kind
of entity and metric, how many cells that concerns and why, and lists the cells
whose text could not be read, so that the export can be mended.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.numeric import PLAIN_NUMBER, sql_name
from codeplume.session import fresh_folder
from codeplume.sources import tables

# Columns that name an entity; all others of the export are metrics.
NAME_COLUMNS = ["Kind", "Name", "File", "LongName"]
METRICS = [c for c in tables.ENTITY_COLUMNS if c not in NAME_COLUMNS]

# What a cell can be, in the order of the report's columns.
CELL_STATES = ["missing", "blank", "number", "unreadable"]


def cell_state(metric: str) -> Column:
    """State of a cell: ``missing`` (null), ``blank``, ``number`` (a plain decimal number) or ``unreadable``."""
    text = F.col(metric).cast("string")
    return F.when(text.isNull(), "missing").when(text.rlike(r"^\s*$"), "blank").when(text.rlike(PLAIN_NUMBER), "number").otherwise("unreadable")


def cell_counts_of(entities: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """``Kind, metric`` and the number of cells in each state, repeated rows counted each.

    The export is read once: one wide row per kind holds all counts and is then
    turned into one row per metric.
    """
    metrics = metrics or METRICS
    states = entities.select("Kind", *[cell_state(m).alias(m) for m in metrics])
    counts = [F.count_if(F.col(m) == s).alias(f"{i}_{s}") for i, m in enumerate(metrics) for s in CELL_STATES]
    wide = states.groupBy("Kind").agg(*counts)
    rows = ", ".join(f"'{m}', " + ", ".join(f"`{i}_{s}`" for s in CELL_STATES) for i, m in enumerate(metrics))
    return wide.select("Kind", F.expr(f"stack({len(metrics)}, {rows}) AS (metric, {', '.join(CELL_STATES)})"))


def unreadable_cells_of(entities: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """The cells that hold text but no number: ``Kind, File, LongName, metric, text``."""
    metrics = metrics or METRICS
    cells = ", ".join(f"struct('{m}' AS metric, CAST({sql_name(m)} AS STRING) AS text)" for m in metrics)
    listed = entities.selectExpr("Kind", "File", "LongName", f"inline(array({cells}))")
    return listed.where(cell_state("text") == "unreadable")


def write_audit(entities: DataFrame, output: str) -> tuple[str, str]:
    """Write both tables below ``output``, replacing those of an earlier audit; their places."""
    counts, cells = os.path.join(output, "cell_counts"), os.path.join(output, "unreadable_cells")
    cell_counts_of(entities).write.mode("overwrite").parquet(counts)
    unreadable_cells_of(entities).write.mode("overwrite").parquet(cells)
    return counts, cells


def metric_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the folder's entity export into a new folder; the counts."""
    counts, _ = write_audit(tables.entities(spark, folder), fresh_folder(spark, "metric-audit"))
    return spark.read.parquet(counts)

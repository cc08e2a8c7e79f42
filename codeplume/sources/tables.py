"""Input tables of a report and how they are read.

A report reads five inputs, each optional:

* the entity export (one row per code entity, every metric as text),
* the line-count table (one row per counted file),
* the duplication reports, as two element tables: listed files and
  duplications with their occurrences,
* the nightly metric history.

They can come as Parquet tables (already converted exports) or in the tools'
own formats (CSV, XML); the readers here return the same schemas either way,
so every operator downstream sees one shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the entity export, in the order the export writes them.
ENTITY_COLUMNS = [
    "Kind",
    "Name",
    "File",
    "LongName",
    "CountLine",
    "CountLineBlank",
    "CountLineCode",
    "CountLineComment",
    "CountStmt",
    "CountDeclFunction",
    "RatioCommentToCode",
    "AvgCyclomatic",
    "AvgEssential",
    "SumCyclomatic",
    "MaxNesting",
    "Cyclomatic",
    "Essential",
]

# Columns every line-count table must have.
LINECOUNT_REQUIRED = ["language", "filename", "blank", "comment", "code"]

# Metric columns of the history table.
HISTORY_METRICS = ["CountLineCode", "AvgCyclomatic", "PmdCloneRatio"]

# Table names under which the inputs are stored in a folder of Parquet tables.
ENTITY_TABLE = "und_entities"
LINECOUNT_TABLE = "cloc_files"
CPD_FILES_TABLE = "cpd_files"
CPD_DUPLICATIONS_TABLE = "cpd_duplications"
HISTORY_TABLE = "metric_history"

class MissingColumnsError(ValueError):
    """A table lacks columns a task needs."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table}: missing columns: {', '.join(missing)}")
        self.missing = missing


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def conform_entities(df: DataFrame) -> DataFrame:
    """The entity export with every known column present, as text.

    Absent optional columns become typed nulls, extra columns are kept after
    the known ones.  Decided on the schema at plan time, so it costs no job.
    """
    types = dict(df.dtypes)

    def known(c: str) -> str:
        if c not in types:
            return f"CAST(NULL AS STRING) AS `{c}`"
        return f"`{c}`" if types[c] == "string" else f"CAST(`{c}` AS STRING) AS `{c}`"

    extra = [f"`{c}`" for c in df.columns if c not in ENTITY_COLUMNS]
    return df.selectExpr(*[known(c) for c in ENTITY_COLUMNS], *extra)


def require_columns(df: DataFrame, required: list[str], table: str) -> None:
    """Raise ``MissingColumnsError`` naming every required column ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(table, missing)


# A null marker that never occurs in an export, so that empty cells are read
# as the empty text the export wrote rather than as null.
NO_NULL_MARKER = "\u0000"


def _csv(spark: SparkSession, multiline: bool):
    """CSV as the tools write it: doubled quotes, and line breaks inside quotes."""
    return spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("multiLine", multiline)


def read_entity_csv(spark: SparkSession, path: str | list[str], multiline: bool = True) -> DataFrame:
    """Entity export CSV, every column as text, empty cells kept as ``''``.

    Quoted line breaks are read as text, which takes one task per file: give a
    large export as several files or as Parquet, or turn ``multiline`` off if
    no cell has a line break.
    """
    df = (
        _csv(spark, multiline)
        .option("emptyValue", "")
        .option("nullValue", NO_NULL_MARKER)
        .csv(path)
    )
    return conform_entities(df)


def read_linecount_csv(spark: SparkSession, path: str | list[str], multiline: bool = True) -> DataFrame:
    """Line-count CSV as written by the counter's by-file report.

    Counts are read as text first and then as whole numbers, so a malformed
    count becomes null instead of failing the scan.
    """
    df = _csv(spark, multiline).csv(path)
    require_columns(df, LINECOUNT_REQUIRED, "line counts")
    return df.select(
        F.col("language").cast("string").alias("language"),
        F.col("filename").cast("string").alias("filename"),
        *[F.col(c).try_cast("bigint").alias(c) for c in ("blank", "comment", "code")],
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """History CSV: ``date`` stays text, metrics are read as doubles."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    require_columns(df, ["date"], "history")
    cols = [F.col("date").cast("string").alias("date")]
    for c in HISTORY_METRICS:
        cols.append((F.col(c).try_cast("double") if c in df.columns else F.lit(None).cast("double")).alias(c))
    return df.select(*cols)


def entities(spark: SparkSession, folder: str) -> DataFrame:
    """The entity export table of a folder, conformed to the known columns."""
    return conform_entities(read_table(spark, folder, ENTITY_TABLE))


def linecounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINECOUNT_TABLE)


def cpd_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CPD_FILES_TABLE)


def cpd_duplications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CPD_DUPLICATIONS_TABLE)


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY_TABLE)

"""Reports that hold the inputs against each other, or one run against another.

``source_coverage`` tells which of the three tools know a file and how far their
line counts differ.  ``run_changes`` lists the files that differ between two
report runs.  Both put all sides into one tagged union and group it once by
file, so repeated rows change nothing and no side is joined to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.numeric import num
from codeplume.functions.paths import DEFAULT_PREFIX, normalize_path
from codeplume.plans.entities import file_rows, scatter_of
from codeplume.plans.linecounts import counted_files
from codeplume.sources import tables

# Figures of a file that are compared between runs, and how a column of each is named.
RUN_FIGURES = {"CountLineCode": "code", "AvgCyclomatic": "complexity", "PmdCloneTokensSum": "clone_tokens"}


def source_coverage_of(
    entities: DataFrame, linecounts: DataFrame, files: DataFrame, duplications: DataFrame, prefix: str | None = DEFAULT_PREFIX
) -> DataFrame:
    """One row per file that any source knows.

    ``in_entities``, ``in_line_counts`` and ``in_reports`` tell which sources
    have it; ``entity_code`` and ``counted_code`` are the largest code line
    counts of its rows there, and ``difference`` is the second less the first.
    What a source lacks is null.  A duplication report knows the files that it
    lists and those of its duplications.
    """
    nothing = {"entity_code": "double", "counted_code": "bigint"}

    def tagged(rows: DataFrame, path: F.Column, source: str, **figure: F.Column) -> DataFrame:
        figures = [figure.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in nothing.items()]
        return rows.select(normalize_path(path, prefix).alias("File"), F.lit(source).alias("source"), *figures)

    known = [
        tagged(file_rows(entities), F.col("File"), "entities", entity_code=num("CountLineCode")),
        tagged(counted_files(linecounts), F.col("filename"), "line counts", counted_code=F.col("code")),
        tagged(files, F.col("path"), "reports"),
        tagged(duplications.select(F.explode("file.path").alias("path")), F.col("path"), "reports"),
    ]
    union = known[0]
    for rows in known[1:]:
        union = union.unionByName(rows)
    return union.groupBy("File").agg(
        *[F.bool_or(F.col("source") == s).alias(c) for s, c in (("entities", "in_entities"), ("line counts", "in_line_counts"), ("reports", "in_reports"))],
        *[F.max(c).alias(c) for c in nothing],
    ).withColumn("difference", F.col("counted_code") - F.col("entity_code"))


def run_figures(entities: DataFrame, ratio: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Rows with the figures of one run's entity files and, under ``listed`` false, of its clone table."""
    points = scatter_of(entities, prefix).selectExpr("File", "true AS listed", "CountLineCode", "AvgCyclomatic", "CAST(NULL AS BIGINT) AS PmdCloneTokensSum")
    clones = ratio.selectExpr("File", "false AS listed", "CAST(NULL AS DOUBLE) AS CountLineCode", "CAST(NULL AS DOUBLE) AS AvgCyclomatic", "PmdCloneTokensSum")
    return points.unionByName(clones)


def run_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files that two runs (``run_figures``) do not share, or that differ in a figure.

    ``File, change`` (``added``, ``removed`` or ``changed``) and every figure
    ``before`` and ``after``; those of a run without the file are null.  A file
    counts with its largest figures, and without clones it has 0 duplicated
    tokens.  Files that only a clone table knows are left out.
    """
    both = before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))
    figures = []
    for run, later in (("before", False), ("after", True)):
        own = F.col("later") == later
        figures.append(F.bool_or(own & F.col("listed")).alias(f"in_{run}"))
        figures += [F.max(F.when(own, F.col(c))).alias(f"{name}_{run}") for c, name in RUN_FIGURES.items()]
    files = both.groupBy("File").agg(*figures).where("in_before OR in_after")
    for run in ("before", "after"):
        tokens = f"clone_tokens_{run}"
        files = files.withColumn(tokens, F.expr(f"IF(in_{run}, coalesce({tokens}, 0), NULL)"))
    same = " AND ".join(f"{n}_before <=> {n}_after" for n in RUN_FIGURES.values())
    change = F.expr("CASE WHEN NOT in_before THEN 'added' WHEN NOT in_after THEN 'removed' ELSE 'changed' END").alias("change")
    columns = [f"{n}_{run}" for n in RUN_FIGURES.values() for run in ("before", "after")]
    return files.where(f"NOT (in_before AND in_after AND {same})").select("File", change, *columns)


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the three sources know each file, and how far their code line counts differ."""
    return source_coverage_of(
        tables.entities(spark, folder), tables.linecounts(spark, folder), tables.cpd_files(spark, folder), tables.cpd_duplications(spark, folder)
    )

"""The merged table: entity file rows full-outer-joined with per-file clone figures.

Every entity file row (repeats kept) is paired with the clone row of its
normalised path; clone rows without an entity row stay on their own.  The
clone side has exactly one row per ``File`` (it is an aggregate), so a
``File`` with k entity rows gives k merged rows, and one without gives one.

Two physical forms serve different consumers:

* ``merged_rows`` keeps one row per merged row, for row-level outputs
  (listings, top lists, quantiles, correlations).  It is planned as a left
  join of the entity rows to the unique-key clone side plus the clone rows
  whose ``File`` has no entity row (anti join against de-duplicated keys).
  Unlike a full outer join, both joins let adaptive execution broadcast a
  small clone side, and split a skewed entity key if the clone side is a
  written table (an aggregate in the same plan fixes the partitioning).
* ``merged_by_file`` pre-aggregates the entity rows per ``File`` before the
  join (map-side partial aggregation), so sums and means over merged rows
  shuffle one row per file instead of one per entity row.  Both join sides
  are then unique and already hash-partitioned by ``File``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeplume.functions.numeric import num
from codeplume.functions.paths import DEFAULT_PREFIX, normalize_path

# Entity columns carried into the merged table, as text.
ENTITY_MERGE_COLUMNS = [
    "CountLineCode",
    "CountLine",
    "CountLineComment",
    "RatioCommentToCode",
    "AvgCyclomatic",
    "AvgEssential",
]

# Clone columns of the per-file clone table.
CLONE_COLUMNS = ["PmdTotalTokens", "PmdCloneTokensSum", "PmdCloneRatio"]

# Metrics of the merged table read as numbers (null, junk, unmatched: 0).
NUMERIC_METRICS = ENTITY_MERGE_COLUMNS + CLONE_COLUMNS


def entity_file_rows(entities: DataFrame, prefix: str | None = DEFAULT_PREFIX, has_kinds: bool = True) -> DataFrame:
    """Entity rows whose Kind contains ``File``: normalised ``File`` and the merge columns.

    An export without kinds (``has_kinds`` off) gives all its rows.
    """
    files = entities.where("contains(Kind, 'File')") if has_kinds else entities
    return files.select(normalize_path("File", prefix).alias("File"), *ENTITY_MERGE_COLUMNS)


# Row-level merge: entity rows left-joined to the unique-key clone side, plus
# clone rows whose File has no entity row (anti join on de-duplicated keys).
MERGED_ROWS_SQL = """
SELECT e.File, e.CountLineCode, e.CountLine, e.CountLineComment, e.RatioCommentToCode, e.AvgCyclomatic,
       e.AvgEssential, c.PmdTotalTokens, c.PmdCloneTokensSum, c.PmdCloneRatio
FROM {entity} e LEFT JOIN {clone} c ON e.File = c.File
UNION ALL
SELECT c.File, CAST(NULL AS STRING), CAST(NULL AS STRING), CAST(NULL AS STRING), CAST(NULL AS STRING),
       CAST(NULL AS STRING), CAST(NULL AS STRING), c.PmdTotalTokens, c.PmdCloneTokensSum, c.PmdCloneRatio
FROM {clone} c LEFT ANTI JOIN (SELECT DISTINCT File FROM {entity}) k ON c.File = k.File
"""


def merged_rows(file_rows: DataFrame, ratio: DataFrame) -> DataFrame:
    """Row-level merged table; entity columns as text, clone columns as in ``ratio``."""
    entity = file_rows.selectExpr("File", *[f"CAST({c} AS STRING) AS {c}" for c in ENTITY_MERGE_COLUMNS])
    clone = ratio.select("File", *CLONE_COLUMNS)
    return file_rows.sparkSession.sql(MERGED_ROWS_SQL, entity=entity, clone=clone)


def numbers_of(rows: DataFrame) -> DataFrame:
    """The rows of the merged table with every metric read as a double."""
    return rows.select("File", *[num(c).alias(c) for c in NUMERIC_METRICS])


def numeric_merged_rows(file_rows: DataFrame, ratio: DataFrame) -> DataFrame:
    """Row-level merged table with every metric read as a double."""
    return numbers_of(merged_rows(file_rows, ratio))


def risk_score() -> F.Column:
    """``0.4*AvgCyclomatic + 0.3*AvgEssential + 0.3*PmdCloneRatio`` over numeric columns."""
    return F.expr("0.4D * AvgCyclomatic + 0.3D * AvgEssential + 0.3D * PmdCloneRatio")


def merged_by_file(file_rows: DataFrame, ratio: DataFrame) -> DataFrame:
    """One row per ``File`` with sums over its merged rows.

    Columns: ``File, rows`` (merged rows of the file), ``CountLineCode,
    CountLine, CountLineComment, RatioCommentToCode, AvgCyclomatic,
    AvgEssential, PmdTotalTokens, PmdCloneTokensSum, PmdCloneRatio`` (sums
    over the merged rows), ``loc_x_comment`` and ``loc_x_clone`` (sums of
    ``CountLineCode`` times comment ratio / clone ratio).
    """
    values = file_rows.select("File", *[num(c).alias(c) for c in ENTITY_MERGE_COLUMNS])
    entity = values.groupBy("File").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_{c}") for c in ENTITY_MERGE_COLUMNS],
        F.expr("sum(CountLineCode * RatioCommentToCode)").alias("_loc_x_comment"),
    )
    clone = ratio.selectExpr("File", *[f"CAST({c} AS DOUBLE) AS _{c}" for c in CLONE_COLUMNS])
    j = entity.join(clone, "File", "full_outer")
    rows = "CAST(greatest(coalesce(_n, 0), 1) AS BIGINT)"
    return j.selectExpr(
        "File",
        f"{rows} AS rows",
        *[f"coalesce(_{c}, 0D) AS {c}" for c in ENTITY_MERGE_COLUMNS],
        *[f"coalesce(_{c}, 0D) * {rows} AS {c}" for c in CLONE_COLUMNS],
        "coalesce(_loc_x_comment, 0D) AS loc_x_comment",
        "coalesce(_CountLineCode, 0D) * coalesce(_PmdCloneRatio, 0D) AS loc_x_clone",
    )

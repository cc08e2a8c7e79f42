"""Reports that locate duplicated code: pairs of files that share it, and the
duplicated line ranges of every file.

Repeated rows of a report change neither: equal duplications count once per
report, and line ranges are unions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.functions.paths import DEFAULT_PREFIX, normalize_path
from codeplume.operators.coverage import MIN_LINES
from codeplume.sources import tables

# Files of one duplication that are paired within a task.
PAIR_BLOCK = 64

# Line numbers per bucket of the range union.
BUCKET_LINES = 1 << 14


def file_pairs_of(
    duplications: DataFrame, prefix: str | None = DEFAULT_PREFIX, min_lines: int = MIN_LINES, block: int = PAIR_BLOCK
) -> DataFrame:
    """Pairs of different files that share duplications: ``file_a, file_b, duplications, tokens``.

    ``file_a`` comes first in code-point order.  Rows equal in report, lines,
    tokens and occurrences are one duplication; ``tokens`` adds those of the
    shared duplications (missing ones as 0).

    A duplication of k files has k * (k - 1) / 2 pairs.  Where it has more than
    ``block`` files, these are cut into blocks, and every two blocks are sent to
    a task of their own before they are paired.
    """
    long = duplications.where(F.coalesce(F.col("lines"), F.lit(0)) >= min_lines).select("report", "lines", "tokens", "file").distinct()
    names = F.array_sort(F.array_distinct(F.transform("file.path", lambda p: normalize_path(p, prefix))))
    files = long.select(F.coalesce("tokens", F.lit(0)).alias("tokens"), names.alias("files")).where("size(files) > 1")

    narrow = files.where(f"size(files) <= {block}").selectExpr("tokens", "files", "posexplode(files) AS (place, file_a)")
    narrow = narrow.selectExpr("tokens", "file_a", "explode(slice(files, place + 2, size(files))) AS file_b")

    cut = f"transform(sequence(0, (size(files) - 1) div {block}), k -> slice(files, CAST(k * {block} + 1 AS INT), {block}))"
    wide = files.where(f"size(files) > {block}").selectExpr("tokens", f"{cut} AS blocks")
    wide = wide.selectExpr("tokens", "blocks", "posexplode(blocks) AS (k, a)").selectExpr("tokens", "a", "explode(slice(blocks, k + 1, size(blocks))) AS b")
    wide = wide.repartition("a", "b").selectExpr("tokens", "b", "explode(a) AS file_a").selectExpr("tokens", "file_a", "explode(b) AS file_b")
    wide = wide.where("file_a < file_b")

    pairs = narrow.unionByName(wide)
    return pairs.groupBy("file_a", "file_b").agg(F.count(F.lit(1)).alias("duplications"), F.sum("tokens").cast("bigint").alias("tokens"))


def line_ranges_of(
    duplications: DataFrame, prefix: str | None = DEFAULT_PREFIX, min_lines: int = MIN_LINES, bucket_lines: int = BUCKET_LINES
) -> DataFrame:
    """Longest runs of duplicated lines of every file: ``File, from_line, to_line``, both included.

    An occurrence covers the lines from ``line`` to ``endline``; one without
    both, or that ends before it starts, covers none.

    Ranges are first merged within buckets of line numbers, so that a file with
    very many occurrences is spread over tasks; the few merged ranges of each
    bucket are then joined over the edges.
    """
    found = duplications.where(F.coalesce(F.col("lines"), F.lit(0)) >= min_lines).select(F.explode("file").alias("o"))
    found = found.select(normalize_path(F.col("o.path"), prefix).alias("File"), F.col("o.line").alias("a"), F.col("o.endline").alias("z")).where("a <= z")
    w = int(bucket_lines)
    cut = found.selectExpr("File", "a", "z", f"explode(sequence(floor(a / {w}), floor(z / {w}))) AS bucket")
    cut = cut.selectExpr("File", "bucket", f"greatest(a, bucket * {w}) AS a", f"least(z, bucket * {w} + {w - 1}) AS z")
    longest = cut.groupBy("File", "bucket", "a").agg(F.max("z").alias("z"))
    return _merged(_merged(longest, "File, bucket").drop("bucket"), "File").selectExpr("File", "a AS from_line", "z AS to_line")


def _merged(ranges: DataFrame, keys: str) -> DataFrame:
    """Ranges ``a`` to ``z`` of every key, those that touch or overlap joined."""
    before = f"max(z) OVER (PARTITION BY {keys} ORDER BY a, z ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    marked = ranges.selectExpr("*", f"IF(a <= {before} + 1, 0, 1) AS starts")
    runs = marked.selectExpr("*", f"sum(starts) OVER (PARTITION BY {keys} ORDER BY a, z ROWS UNBOUNDED PRECEDING) AS run")
    return runs.groupBy(*keys.split(", "), "run").agg(F.min("a").alias("a"), F.max("z").alias("z")).drop("run")


def clone_file_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of files that share duplicated code, to find what to refactor together."""
    return file_pairs_of(tables.cpd_duplications(spark, folder))


def clone_line_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated line ranges of every file, merged over all reports."""
    return line_ranges_of(tables.cpd_duplications(spark, folder))

"""Duplicated-token coverage: interval unions per report and file.

A duplication of ``tokens`` tokens starting at ``begintoken`` covers the token
positions ``[begintoken, begintoken + tokens)`` of each file it occurs in.
The duplicated tokens of a file in a report are the distinct positions in the
union of those intervals.  Tokens are never materialised: the union is
measured with a running-maximum window over intervals sorted by start.

Scale design.  One generated file may hold a large share of all
occurrences, so ``(report, path)`` is a skewed key.  Each interval is cut at
the edges of fixed-width token buckets; coverage is additive over disjoint
buckets, so every ``(report, path, bucket)`` is measured on its own.  Before
the window, intervals are reduced to the longest one per start position
(map-side partial aggregation), which bounds every window partition by the
bucket width no matter how often a file repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeplume.functions.numeric import percent
from codeplume.functions.paths import DEFAULT_PREFIX, normalize_path

# Duplications shorter than this many lines only register their paths.
MIN_LINES = 10

# Token positions per bucket; a window partition never exceeds this many rows.
BUCKET_TOKENS = 1 << 14

# What duplicated tokens are counted by.
PATH_KEYS = ["report", "path"]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def interval_pieces(intervals: DataFrame, keys: list[str], start: str, end: str, bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """Intervals cut at token-bucket edges: ``keys + [_bucket, _start, _total, _end]``.

    Every input row also gives one row without a bucket, which registers its
    keys; a row with an empty interval gives nothing else.
    """
    names, w = [_quoted(k) for k in keys], int(bucket_tokens)
    slots = (
        "explode(concat(array(CAST(NULL AS BIGINT)), "
        f"IF(_e > _b, sequence(floor(_b / {w}), floor((_e - 1) / {w})), CAST(array() AS ARRAY<BIGINT>)))) AS _bucket"
    )
    cut = intervals.selectExpr(*names, f"{_quoted(start)} AS _b", f"{_quoted(end)} AS _e").selectExpr(*names, "_b", "_e", slots)
    return cut.selectExpr(
        *names,
        "_bucket",
        f"IF(_bucket IS NULL, NULL, greatest(_b, _bucket * {w})) AS _start",
        "CAST(0 AS BIGINT) AS _total",
        f"IF(_bucket IS NULL, NULL, least(_e, (_bucket + 1) * {w})) AS _end",
    )


def longest_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """The longest piece per start, and the summed totals of every key."""
    return pieces.groupBy(*keys, "_bucket", "_start").agg(F.sum("_total").alias("_total"), F.max("_end").alias("_end"))


def measured(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, from ``longest_pieces``: summed ``total`` and the size of the interval union, ``covered``.

    Within a bucket, the running maximum of the earlier ends tells how many
    new positions each start adds.
    """
    names = ", ".join(_quoted(k) for k in keys)
    reached = (
        f"max(_end) OVER (PARTITION BY {names}, _bucket ORDER BY _start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    added = f"IF(_bucket IS NULL, 0, greatest(0, _end - greatest(_start, coalesce({reached}, _start)))) AS _added"
    return (
        pieces.selectExpr(*[_quoted(k) for k in keys], "_total", added)
        .groupBy(*keys)
        .agg(F.sum("_total").alias("total"), F.sum("_added").alias("covered"))
    )


def covered_length(
    intervals: DataFrame,
    keys: list[str],
    start: str = "b",
    end: str = "e",
    bucket_tokens: int = BUCKET_TOKENS,
) -> DataFrame:
    """Per key, the number of integers in the union of ``[start, end)``.

    ``intervals`` has the key columns and bigint ``start``/``end``; empty
    intervals are ignored.  Returns ``keys + [covered]``; keys without a
    non-empty interval are absent.
    """
    filled = intervals.where(F.col(end) > F.col(start))
    return measured(longest_pieces(interval_pieces(filled, keys, start, end, bucket_tokens), keys), keys).drop("total")


def element_rows(
    files: DataFrame, duplications: DataFrame, min_lines: int = MIN_LINES, bucket_tokens: int = BUCKET_TOKENS
) -> DataFrame:
    """Listed files and duplication occurrences in the row shape of ``interval_pieces``, per report and path.

    Each table is read once.  A missing token count or start reads as 0; an
    occurrence in a duplication of fewer than ``min_lines`` lines (or of
    unknown length) only registers its path.
    """
    nothing = "CAST(NULL AS BIGINT)"
    listed = files.selectExpr(
        "report",
        "path",
        f"{nothing} AS _bucket",
        f"{nothing} AS _start",
        "CAST(coalesce(totalNumberOfTokens, 0) AS BIGINT) AS _total",
        f"{nothing} AS _end",
    )
    counted = f"IF(lines >= {int(min_lines)}, coalesce(tokens, 0), 0)" if min_lines > 0 else "coalesce(tokens, 0)"
    found = duplications.selectExpr("report", f"CAST({counted} AS BIGINT) AS n", "explode(file) AS o")
    found = found.selectExpr("report", "o.path AS path", "n", "CAST(coalesce(o.begintoken, 0) AS BIGINT) AS b")
    return listed.unionByName(
        interval_pieces(found.selectExpr("report", "path", "b", "b + n AS e"), PATH_KEYS, "b", "e", bucket_tokens)
    )


def path_tokens(pieces: DataFrame) -> DataFrame:
    """``report, path, total_tokens, clone_tokens`` from the longest pieces of ``element_rows``."""
    return measured(pieces, PATH_KEYS).withColumnsRenamed({"total": "total_tokens", "covered": "clone_tokens"})


def clone_tokens(
    files: DataFrame,
    duplications: DataFrame,
    min_lines: int = MIN_LINES,
    bucket_tokens: int = BUCKET_TOKENS,
) -> DataFrame:
    """Per report and exact path: listed token total and distinct duplicated tokens.

    ``total_tokens`` sums ``totalNumberOfTokens`` (null as 0) over the
    report's file rows, repeats adding again.  ``clone_tokens`` measures the
    union of the intervals of duplications with at least ``min_lines`` lines.
    A path seen only inside duplications (of any length) is present with
    total 0.  Columns: ``report, path, total_tokens, clone_tokens``.
    """
    return path_tokens(longest_pieces(element_rows(files, duplications, min_lines, bucket_tokens), PATH_KEYS))


def clone_ratio(tokens: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Per normalised file: tokens and duplicated tokens added across reports.

    Input is ``clone_tokens`` output.  Columns: ``File, PmdTotalTokens,
    PmdCloneTokensSum, PmdCloneRatio`` (percent, 0 when the total is 0).
    """
    per_file = tokens.groupBy(normalize_path("path", prefix).alias("File")).agg(
        F.sum("total_tokens").alias("PmdTotalTokens"),
        F.sum("clone_tokens").alias("PmdCloneTokensSum"),
    )
    return per_file.selectExpr(
        "File",
        "PmdTotalTokens",
        "PmdCloneTokensSum",
        "CASE WHEN PmdTotalTokens != 0 THEN PmdCloneTokensSum / PmdTotalTokens * 100D ELSE 0D END AS PmdCloneRatio",
    )


def clone_summary(ratio: DataFrame) -> DataFrame:
    """One row: ``TotalFileTokens, CloneUniqueTokens, CloneRatio`` over per-file rows."""
    sums = ratio.agg(
        F.coalesce(F.sum("PmdTotalTokens"), F.lit(0)).cast("bigint").alias("TotalFileTokens"),
        F.coalesce(F.sum("PmdCloneTokensSum"), F.lit(0)).cast("bigint").alias("CloneUniqueTokens"),
    )
    return sums.withColumn("CloneRatio", percent(F.col("CloneUniqueTokens"), F.col("TotalFileTokens")))

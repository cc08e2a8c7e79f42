"""Directory-tree rollups: level-by-level prefix sums and treemap node tables.

Both are prefix rollups: every row contributes to each prefix of its path.
Instead of one group-by per level, rows are exploded once into their
prefixes and aggregated in a single shuffle.  Map-side partial aggregation
collapses the explosion before the exchange, so the shuffle carries one row
per (task, prefix), not per (row, prefix).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeplume.functions.numeric import ratio_or_null, truncate_to_long
from codeplume.functions.paths import path_parts

# Deepest directory level of the hierarchy rollup unless configured otherwise.
DEFAULT_MAX_LEVEL = 8

# Path of the level-0 row that covers every file.
ALL_FILES = "ALL_FILES"

# Bucket of rows whose directory is shallower than the level being rolled up.
SHALLOW_BUCKET = "root"


def directory_rollup(
    rows: DataFrame,
    dir_col: str,
    measures: dict[str, str],
    max_level: int = DEFAULT_MAX_LEVEL,
) -> DataFrame:
    """Sums of ``measures`` and row counts per directory prefix, level by level.

    ``rows`` has a normalised directory column ``dir_col`` (no outer ``/``,
    never ``''``) and double measure columns.  Level 0 is one row with Path
    ``ALL_FILES``; level i (1..L, L = min(max_level, deepest directory)) has
    one row per first-i-parts prefix, rows with fewer parts going to
    ``root``.  ``measures`` maps output name to input column; sums are
    truncated toward zero.  Columns: ``Level, Path, <measures>, FileCount``.

    The deepest directory comes from an uncorrelated scalar subquery (one
    small aggregate), so the level range is data-driven without a driver
    round trip.
    """
    if max_level < 0:
        max_level = DEFAULT_MAX_LEVEL
    parts = F.split(F.col(dir_col), "/")
    with_parts = rows.select(parts.alias("_parts"), *[F.col(c).alias(f"_m_{k}") for k, c in measures.items()])
    deepest = with_parts.select(F.coalesce(F.max(F.size("_parts")), F.lit(0)).alias("d")).scalar()
    top = F.least(F.lit(max_level), deepest)
    level = F.col("_level")
    path = (
        F.when(level == 0, F.lit(ALL_FILES))
        .when(F.size("_parts") >= level, F.array_join(F.slice("_parts", F.lit(1), level), "/"))
        .otherwise(F.lit(SHALLOW_BUCKET))
    )
    exploded = with_parts.select(
        F.explode(F.sequence(F.lit(0), top)).alias("_level"), "_parts", *[f"_m_{k}" for k in measures]
    ).select(level.cast("int").alias("Level"), path.alias("Path"), *[f"_m_{k}" for k in measures])
    sums = [truncate_to_long(F.sum(f"_m_{k}")).alias(k) for k in measures]
    return exploded.groupBy("Level", "Path").agg(*sums, F.count(F.lit(1)).alias("FileCount"))


def _names(depth: Column) -> list[Column]:
    """``id, parent, label`` of nodes with an ``id``; the last part may hold any character but ``/``."""
    label = F.substring_index("id", "/", -1)
    parent = F.when(depth == 1, F.lit("")).otherwise(F.col("id").substr(F.lit(1), F.length("id") - F.length(label) - 1))
    return [F.col("id"), parent.alias("parent"), label.alias("label")]


def treemap_nodes(rows: DataFrame, path: Column, size: Column, colour: Column, max_depth: int | None = None) -> DataFrame:
    """Treemap node table of a path hierarchy.

    Rows with ``size > 0`` contribute to every prefix ``p1..pk`` of their path
    (split at ``/`` after stripping outer ``/``).  One node per prefix:
    ``id`` the prefix joined by ``/``, ``parent`` the id of the k-1 prefix
    (``''`` at depth 1), ``label`` the last part, ``depth`` k, ``value`` the
    summed size and ``colour`` the size-weighted mean colour
    ``sum(size*colour)/sum(size)``.  Nodes below ``max_depth`` are left out;
    their rows still count in the nodes above.
    """
    kept = rows.select(path_parts(path).alias("_parts"), size.cast("double").alias("_s"), colour.cast("double").alias("_c"))
    kept = kept.where(F.col("_s") > 0)
    depth = F.col("depth")
    deepest = F.size("_parts") if max_depth is None else F.least(F.size("_parts"), F.lit(int(max_depth)))
    exploded = kept.select(
        F.explode(F.sequence(F.lit(1), deepest)).alias("depth"), "_parts", "_s", "_c"
    ).select(
        depth.cast("int").alias("depth"),
        F.array_join(F.slice("_parts", F.lit(1), depth), "/").alias("id"),
        "_s",
        (F.col("_s") * F.col("_c")).alias("_sc"),
    )
    nodes = exploded.groupBy("depth", "id").agg(F.sum("_s").alias("value"), F.sum("_sc").alias("_sc"))
    return nodes.select(*_names(depth), "depth", "value", ratio_or_null(F.col("_sc"), F.col("value")).alias("colour"))


def treemap_overview(rows: DataFrame, path: Column, treemaps: dict[str, tuple[Column, Column]], max_depth: int) -> DataFrame:
    """Nodes of several treemaps of the same rows, down to ``max_depth``, with each treemap's colour range.

    ``treemaps`` maps a name to its size and colour.  The columns of
    ``treemap_nodes`` follow ``treemap``; ``colour_min`` and ``colour_max`` are
    the extreme colours of the rows that the treemap keeps.

    All treemaps are rolled up together.  The node at depth 0, which covers
    every row, gives the colour ranges.
    """
    sums = []
    for i, (size, colour) in enumerate(treemaps.values()):
        s, c = f"_s{i}", f"_c{i}"
        sums += [F.sum(s), F.sum(F.col(s) * F.col(c)), F.min(F.when(F.col(s).isNotNull(), F.col(c))), F.max(F.when(F.col(s).isNotNull(), F.col(c)))]
    cells = [
        column
        for i, (size, colour) in enumerate(treemaps.values())
        for column in (F.when(size > 0, size.cast("double")).alias(f"_s{i}"), colour.cast("double").alias(f"_c{i}"))
    ]
    kept = rows.select(path_parts(path).alias("_parts"), *cells)
    names = [f"_s{i}" for i in range(len(treemaps))] + [f"_c{i}" for i in range(len(treemaps))]
    levels = F.sequence(F.lit(0), F.least(F.size("_parts"), F.lit(int(max_depth))))
    exploded = kept.select(F.explode(levels).alias("depth"), "_parts", *names)
    exploded = exploded.select("depth", F.array_join(F.slice("_parts", F.lit(1), F.col("depth")), "/").alias("id"), *names)
    wide = exploded.groupBy("depth", "id").agg(*[c.alias(f"_x{i}") for i, c in enumerate(sums)])
    stacked = ", ".join(f"'{name}', " + ", ".join(f"_x{4 * i + k}" for k in range(4)) for i, name in enumerate(treemaps))
    nodes = wide.select("depth", "id", F.expr(f"stack({len(treemaps)}, {stacked}) AS (treemap, value, _sc, _lo, _hi)")).where("value IS NOT NULL")
    ranges = nodes.where("depth = 0").selectExpr("treemap", "_lo AS colour_min", "_hi AS colour_max")
    shown = nodes.where("depth > 0").join(F.broadcast(ranges), "treemap")
    colour = ratio_or_null(F.col("_sc"), F.col("value")).alias("colour")
    return shown.select("treemap", *_names(F.col("depth")), F.col("depth").cast("int").alias("depth"), "value", colour, "colour_min", "colour_max")


def two_level_nodes(per_file: DataFrame, value: str, weighted: str | None = None) -> DataFrame:
    """Nodes of a two-level tree (top directory, file).

    ``per_file`` has one row per ``(dir1, File)`` with the summed ``value``
    and, when a colour is wanted, the summed ``value * colour`` in column
    ``weighted``.  File nodes come straight from the input; directory nodes
    (``File`` null) sum their files.  ``colour`` is ``weighted / value``,
    null when ``value`` is 0.
    """
    cols = [F.col("dir1"), F.col("File"), F.col(value).alias("value")]
    if weighted:
        cols.append(F.col(weighted).alias("_w"))
    files = per_file.select(*cols)
    sums = [F.sum("value").alias("value")] + ([F.sum("_w").alias("_w")] if weighted else [])
    dirs = files.groupBy("dir1").agg(*sums).withColumn("File", F.lit(None).cast("string"))
    nodes = files.unionByName(dirs)
    if weighted:
        return nodes.select("dir1", "File", "value", ratio_or_null(F.col("_w"), F.col("value")).alias("colour"))
    return nodes

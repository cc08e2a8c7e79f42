"""Distribution statistics: box plots, histograms, ECDF, correlation, limits.

All statistics are distributed aggregates.  Where a statistic needs a
figure of the whole column first (quantiles before whiskers, min/max before
bins), that figure is an uncorrelated scalar subquery: Spark computes it once
as a small aggregate and inlines it, so nothing row-sized reaches the driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeplume.functions.numeric import ratio_or_zero, sql_name

# Box-plot quantiles.
QUARTILES = [0.25, 0.5, 0.75]

# Default number of equal-width histogram bins.
HISTOGRAM_BINS = 60


def _box_from_quartiles(values: DataFrame, x: str, quart: Column) -> DataFrame:
    """Box statistics of ``values[x]`` given a scalar struct with quartile array ``q``."""
    q1, q3 = quart["q"][0], quart["q"][2]
    iqr = q3 - q1
    low_fence = q1 - F.lit(1.5) * iqr
    high_fence = q3 + F.lit(1.5) * iqr
    v = F.col(x)
    agg = values.agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.min(F.when(v >= low_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("upper_whisker"),
        F.count(F.when((v < low_fence) | (v > high_fence), F.lit(1))).alias("outliers"),
    )
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        "min",
        q1.alias("q1"),
        quart["q"][1].alias("median"),
        q3.alias("q3"),
        "max",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def box_stats(values: DataFrame, x: str) -> DataFrame:
    """One row of exact box statistics of double column ``x``.

    ``n, min, q1, median, q3, max, lower_whisker, upper_whisker, outliers``;
    quantiles interpolate linearly at ``p*(n-1)``; whiskers are the extreme
    values within 1.5 IQR of the quartiles; outliers lie beyond them.

    Quantiles come from ``exact_quantiles``; ``box_stats_approx`` trades
    exactness for a single pass with a fixed-size sketch.
    """
    return _box_from_quartiles(values, x, exact_quantiles(values, x, QUARTILES))


def box_stats_approx(values: DataFrame, x: str, accuracy: int = 10000) -> DataFrame:
    """Box statistics with quartiles from a fixed-size quantile sketch.

    The sketch keeps O(accuracy) values per task, so memory does not grow
    with the data; rank error is about ``1/accuracy``.  Whiskers and outliers
    follow exactly from the reported quartiles.
    """
    quart = values.select(
        F.struct(
            F.percentile_approx(F.col(x), [float(p) for p in QUARTILES], accuracy).cast("array<double>").alias("q"),
        ).alias("s")
    ).scalar()
    return _box_from_quartiles(values, x, quart)


def histogram(values: DataFrame, x: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of ``x`` over ``[min, max]``, one row per non-empty bin.

    ``bin, lo, hi, count``; the maximum falls in the last bin; when all
    values are equal every row is in bin 0 with ``lo = hi = min``.
    """
    rng = values.select(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi")).alias("r")).scalar()
    width = (rng["hi"] - rng["lo"]) / F.lit(float(bins))
    raw = F.floor((F.col(x) - rng["lo"]) / width)
    b = F.when(rng["hi"] == rng["lo"], F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")
    counts = values.where(F.col(x).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    lo = rng["lo"] + F.col("bin") * width
    return counts.select("bin", lo.alias("lo"), (lo + width).alias("hi"), "count")


def histogram_2d(values: DataFrame, x: str, y: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Two-dimensional equal-width histogram (density grid) of ``x`` against ``y``.

    One row per non-empty cell: ``x_bin, y_bin, x_lo, x_hi, y_lo, y_hi, count``.
    """
    rng = values.select(
        F.struct(F.min(x).alias("xl"), F.max(x).alias("xh"), F.min(y).alias("yl"), F.max(y).alias("yh")).alias("r")
    ).scalar()

    def binning(c: str, lo: Column, hi: Column) -> tuple[Column, Column]:
        w = (hi - lo) / F.lit(float(bins))
        raw = F.floor((F.col(c) - lo) / w)
        return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int"), w

    bx, wx = binning(x, rng["xl"], rng["xh"])
    by, wy = binning(y, rng["yl"], rng["yh"])
    counts = values.groupBy(bx.alias("x_bin"), by.alias("y_bin")).agg(F.count(F.lit(1)).alias("count"))
    xlo = rng["xl"] + F.col("x_bin") * wx
    ylo = rng["yl"] + F.col("y_bin") * wy
    return counts.select(
        "x_bin", "y_bin", xlo.alias("x_lo"), (xlo + wx).alias("x_hi"), ylo.alias("y_lo"), (ylo + wy).alias("y_hi"), "count"
    )


def _value_bucket(x: str) -> Column:
    """A whole number that never falls as ``x`` rises: its sign and, in steps of 1/256, its binary logarithm.

    It depends on the value alone, so values can be dealt by range without
    looking at them first.  There are about a million buckets at most.
    """
    v = f"CAST({sql_name(x)} AS DOUBLE)"
    steps = f"CAST(floor((least(log2(abs({v})), 1025D) + 1100D) * 256D) AS INT)"
    return F.expr(f"CASE WHEN {v} = 0 THEN 0 WHEN {v} < 0 THEN -{steps} ELSE {steps} END")


def _bucketed(counts: DataFrame, x: str, weight: str) -> tuple[DataFrame, DataFrame]:
    """``counts`` with their ``_bucket``; and per bucket its total, what is before it (``_offset``) and the ``total`` of all."""
    bucketed = counts.withColumn("_bucket", _value_bucket(x))
    totals = bucketed.groupBy("_bucket").agg(F.sum(weight).alias("_t"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return bucketed, totals.select("_bucket", "_t", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"), F.sum("_t").over(Window.partitionBy()).alias("total"))


def _running(bucketed: DataFrame, offsets: DataFrame, x: str, weight: str) -> DataFrame:
    inside = Window.partitionBy("_bucket").orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = bucketed.join(F.broadcast(offsets.drop("_t")), "_bucket")
    return joined.select(x, weight, (F.sum(weight).over(inside) + F.col("_offset")).alias("cumulative"), "total")


def cumulative_counts(counts: DataFrame, x: str, weight: str) -> DataFrame:
    """Running total of ``weight`` in ascending ``x`` order, computed in parallel.

    ``counts`` has one row per distinct ``x``.  Each bucket of values gets its
    running sums in its own window partition, offset by the totals of the
    buckets before it (one row per bucket, broadcast).  Returns ``x, weight,
    cumulative, total`` (``total`` is the sum of all weights).
    """
    bucketed, offsets = _bucketed(counts, x, weight)
    return _running(bucketed, offsets, x, weight)


def ecdf(values: DataFrame, x: str) -> DataFrame:
    """Exact empirical CDF: one row per distinct ``x`` with the share of rows ``<= x``."""
    counts = values.groupBy(x).agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_counts(counts, x, "_n")
    return cum.select(x, (F.col("cumulative") / F.col("total")).alias("ecdf"))


def exact_quantiles(values: DataFrame, x: str, probs: list[float]) -> Column:
    """Scalar subquery: struct ``n`` and ``q`` (array of the exact quantiles of ``x``).

    Quantiles interpolate linearly between the order statistics at ranks
    ``floor(p*(n-1))`` and ``ceil(p*(n-1))``, nulls ignored.  Rows are counted
    per distinct value, then per bucket of values; only the few buckets that
    hold a wanted rank are put in order, and one aggregate picks the values
    whose ranks are wanted.  No task holds all values.
    """
    counts = values.where(F.col(x).isNotNull()).groupBy(x).agg(F.count(F.lit(1)).alias("_n"))
    bucketed, offsets = _bucketed(counts, x, "_n")
    ranks = [side(F.lit(float(p)) * (F.col("total") - 1)) for p in probs for side in (F.floor, F.ceil)]
    holds = [(F.col("_offset") <= r) & (r < F.col("_offset") + F.col("_t")) for r in ranks]
    cum = _running(bucketed, offsets.where(reduce(or_, holds)), x, "_n").select(
        F.col(x).cast("double").alias("_v"), (F.col("cumulative") - F.col("_n")).alias("_first"), F.col("cumulative").alias("_end"), "total"
    )
    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("total") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_first") <= rank) & (rank < F.col("_end"))
            picks.append(F.max(F.when(hit, F.col("_v"))).alias(f"{side}{i}"))
    picked = cum.agg(F.max("total").alias("n"), *picks)
    qs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        qs.append(F.col(f"lo{i}") + frac * (F.col(f"hi{i}") - F.col(f"lo{i}")))
    return picked.select(
        F.struct(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), F.array(*qs).alias("q")).alias("s")
    ).scalar()


def ecdf_on_grid(values: DataFrame, x: str, start: float, stop: float, step: float) -> DataFrame:
    """Share of rows with ``x <= g`` at every point ``g = start, start+step, ..., stop``.

    Each row is counted at the first grid point at or above it, found in O(1)
    by arithmetic; a running sum over the grid (a fixed, small table) turns
    those counts into shares.  One pass over the data, memory independent of
    the number of rows or distinct values.  Returns ``x`` (the grid point) and
    ``ecdf``.
    """
    points = int(round((stop - start) / step)) + 1
    pos = F.greatest(F.lit(0), F.ceil((F.col(x) - F.lit(start)) / F.lit(step))).cast("int")
    # Values above the last point are counted in one bucket more, for the total.
    hits = values.groupBy(F.least(F.coalesce(pos, F.lit(points)), F.lit(points)).alias("_pos")).agg(F.count(F.lit(1)).alias("_n"))
    grid = values.sparkSession.range(points + 1).select(F.col("id").cast("int").alias("_pos"))
    joined = grid.join(F.broadcast(hits), "_pos", "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
    running = F.sum("_n").over(Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = joined.select("_pos", running.alias("_below"), F.sum("_n").over(Window.partitionBy()).alias("_total")).where(F.col("_pos") < points)
    point = (F.lit(start) + F.col("_pos") * F.lit(step)).alias("x")
    return joined.select(point, ratio_or_zero(F.col("_below"), F.col("_total")).alias("ecdf"))


def pearson_matrix(values: DataFrame, metrics: list[str]) -> DataFrame:
    """Pearson correlation of every ordered metric pair, 0 where undefined.

    One aggregate computes every population covariance and standard deviation
    (one-pass moments, map-side combined) and each metric's min and max; the
    square matrix is then unpacked into ``metric_a, metric_b, corr`` rows with
    ``stack``.  A metric is constant (correlation undefined, reported as 0)
    exactly when its min equals its max; merged moment sums can leave a tiny
    non-zero variance for such a column, so the variance is not used for that
    test.
    """
    names = {m: sql_name(m) for m in metrics}
    aggs = []
    for i, m in enumerate(metrics):
        aggs += [
            F.expr(f"stddev_pop({names[m]})").alias(f"sd{i}"),
            F.expr(f"min({names[m]}) < max({names[m]})").alias(f"varies{i}"),
        ]
    for i, j in combinations(range(len(metrics)), 2):
        aggs.append(F.expr(f"covar_pop({names[metrics[i]]}, {names[metrics[j]]})").alias(f"cov{i}_{j}"))
    moments = values.agg(*aggs)

    def corr(i: int, j: int) -> str:
        if i == j:
            return f"CASE WHEN varies{i} THEN 1D ELSE 0D END"
        lo, hi = min(i, j), max(i, j)
        return (
            f"CASE WHEN varies{i} AND varies{j} AND sd{i} * sd{j} > 0 "
            f"THEN cov{lo}_{hi} / (sd{i} * sd{j}) ELSE 0D END"
        )

    def label(m: str) -> str:
        return "'" + m.replace("\\", "\\\\").replace("'", "\\'") + "'"

    n = len(metrics)
    cells = ", ".join(f"{label(metrics[i])}, {label(metrics[j])}, {corr(i, j)}" for i in range(n) for j in range(n))
    return moments.select(F.expr(f"stack({n * n}, {cells}) AS (metric_a, metric_b, corr)"))


def control_limits(values: DataFrame, x: str, sigmas: float = 2.0) -> DataFrame:
    """One row ``n, mean, std, upper, lower`` over non-null ``x`` (sample std)."""
    s = values.where(F.col(x).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std")
    )
    std = F.when(F.col("n") >= 2, F.col("std"))
    return s.select(
        F.col("n").cast("bigint").alias("n"),
        "mean",
        std.alias("std"),
        (F.col("mean") + F.lit(sigmas) * std).alias("upper"),
        (F.col("mean") - F.lit(sigmas) * std).alias("lower"),
    )


def top_n(df: DataFrame, order_col: str, n: int, tie_col: str = "File", columns: list[str] | None = None) -> DataFrame:
    """First ``n`` rows by ``order_col`` descending, ties by ``tie_col`` ascending, with ``rank``.

    Planned as a per-partition top-n followed by a merge of at most
    ``n * partitions`` rows (``TakeOrderedAndProject``); the rank is assigned
    over those ``n`` rows only.
    """
    columns = columns or [tie_col, order_col]
    needed = list(dict.fromkeys([*columns, order_col, tie_col]))
    ordered = df.select(*needed).orderBy(F.desc(order_col), F.asc(tie_col)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(order_col), F.asc(tie_col))).cast("int")
    return ordered.select(*columns, rank.alias("rank"))

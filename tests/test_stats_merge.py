"""Statistics and the entity/clone merge against brute-force computations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from codeplume.operators import stats
from codeplume.operators.merge import merged_by_file, merged_rows, numeric_merged_rows
from codeplume.plans import merged as merged_plans


def values_frame(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "x double")


@pytest.mark.parametrize("seed", [1, 2])
def test_box_stats_match_numpy(spark, seed):
    random.seed(seed)
    xs = [random.choice([0, 0, 1, 2, 3, 5, 8, 40, 300]) + random.random() * (seed - 1) for _ in range(501)]
    r = stats.box_stats(values_frame(spark, xs), "x").first()
    a = np.array(xs)
    q1, med, q3 = np.percentile(a, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    lw, uw = a[a >= lo].min(), a[a <= hi].max()
    assert r["n"] == len(xs) and r["min"] == a.min() and r["max"] == a.max()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert (r["lower_whisker"], r["upper_whisker"]) == pytest.approx((lw, uw))
    assert r["outliers"] == int(((a < lw) | (a > uw)).sum())


def test_approx_box_stats_within_rank_band(spark):
    random.seed(3)
    xs = [random.randint(0, 5000) for _ in range(3000)]
    r = stats.box_stats_approx(values_frame(spark, xs), "x").first()
    a = np.array(xs, dtype=float)
    for p, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
        assert np.percentile(a, (p - 0.01) * 100) <= got <= np.percentile(a, (p + 0.01) * 100)


def test_histogram(spark):
    xs = [0, 0, 1, 2.5, 6, 6]
    rows = {r["bin"]: r for r in stats.histogram(values_frame(spark, xs), "x", 60).collect()}
    assert sum(r["count"] for r in rows.values()) == len(xs)
    assert rows[59]["count"] == 2 and rows[0]["count"] == 2
    assert rows[10]["lo"] == pytest.approx(1.0) and rows[10]["hi"] == pytest.approx(1.1)
    same = stats.histogram(values_frame(spark, [3, 3, 3]), "x").collect()
    assert [(r["bin"], r["lo"], r["hi"], r["count"]) for r in same] == [(0, 3.0, 3.0, 3)]


def test_ecdf_exact_and_grid(spark):
    random.seed(5)
    xs = [random.choice([0.0, 0.0, 12.5, 33.3, 100.0, 150.0]) + random.randint(0, 3) for _ in range(700)]
    df = values_frame(spark, xs)
    got = {r["x"]: r["ecdf"] for r in stats.ecdf(df, "x").collect()}
    a = np.array(xs)
    assert got == {x: pytest.approx((a <= x).mean()) for x in set(xs)}
    grid = {r["x"]: r["ecdf"] for r in stats.ecdf_on_grid(df, "x", 0.0, 100.0, 1.0).collect()}
    assert len(grid) == 101
    for g in range(101):
        assert grid[float(g)] == pytest.approx((a <= g).mean())


def test_pearson_matrix(spark):
    random.seed(9)
    rows = [(float(i), float(2 * i + random.random()), 7.0, float(random.randint(0, 9))) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r["metric_a"], r["metric_b"]): r["corr"] for r in stats.pearson_matrix(df, ["a", "b", "c", "d"]).collect()}
    m = np.array(rows)
    assert len(got) == 16
    assert got[("a", "b")] == pytest.approx(np.corrcoef(m[:, 0], m[:, 1])[0, 1])
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0 and got[("c", "c")] == 0.0 and got[("a", "c")] == 0.0


def test_top_n_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0), ("d", 1.0)], "File string, v double")
    got = [(r["rank"], r["File"]) for r in stats.top_n(df, "v", 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


ENTITY_FILES = [
    ("k1", "10", "12", "1", "5", "1", "2"),
    ("k1", "20", "22", "2", "x", "3", "4"),
    ("k2", "7", None, None, "1", "1", "1"),
    ("only_entity", "3", "3", "0", "0", "0", "0"),
]
RATIO = [("k1", 100, 10, 10.0), ("k2", 50, 50, 100.0), ("only_clone", 10, 1, 10.0)]


def test_merge_row_count_law_and_forms_agree(spark):
    fr = spark.createDataFrame(
        ENTITY_FILES,
        "File string, CountLineCode string, CountLine string, CountLineComment string, "
        "RatioCommentToCode string, AvgCyclomatic string, AvgEssential string",
    )
    ratio = spark.createDataFrame(RATIO, "File string, PmdTotalTokens bigint, PmdCloneTokensSum bigint, PmdCloneRatio double")
    rows = merged_rows(fr, ratio).collect()
    assert len(rows) == 2 + 1 + 1 + 1
    only_clone = [r for r in rows if r["File"] == "only_clone"][0]
    assert only_clone["CountLineCode"] is None and only_clone["PmdTotalTokens"] == 10
    nums = numeric_merged_rows(fr, ratio)
    row_sums = nums.agg(*[F.sum(c).alias(c) for c in ["CountLineCode", "PmdTotalTokens", "PmdCloneTokensSum"]]).first()
    by_file = merged_by_file(fr, ratio)
    file_sums = by_file.agg(*[F.sum(c).alias(c) for c in ["CountLineCode", "PmdTotalTokens", "PmdCloneTokensSum"]]).first()
    assert tuple(row_sums) == tuple(file_sums) == (40.0, 100 * 2 + 50 + 10, 10 * 2 + 50 + 1)
    assert by_file.agg(F.sum("rows")).first()[0] == 5
    m = merged_plans.Merge(fr, ratio)
    dm = {r["dir1"]: r for r in merged_plans.directory_metrics_of(m).collect()}
    assert set(dm) == {"k1", "k2", "only_entity", "only_clone"}
    assert dm["k1"]["AvgCyclomatic"] == pytest.approx((1 + 3) / 2)
    assert dm["k1"]["PmdCloneRatio"] == pytest.approx(10.0)
    kpi = {r["metric"]: r["value"] for r in merged_plans.risk_kpi_of(m).collect()}
    assert kpi["total_loc"] == 40.0 and kpi["avg_cyclomatic"] == pytest.approx((1 + 3 + 1 + 0 + 0) / 5)


@pytest.mark.parametrize("seed", [4, 6])
def test_exact_quantiles_match_numpy(spark, seed):
    random.seed(seed)
    xs = [random.choice([None, 1.0, 2.0, 2.0, 7.5]) if random.random() < 0.3 else random.gauss(0, 10) for _ in range(900)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    r = df.select(stats.exact_quantiles(df, "x", probs).alias("s")).first()["s"]
    a = np.array([x for x in xs if x is not None])
    assert r["n"] == len(a)
    assert r["q"] == pytest.approx(list(np.percentile(a, [p * 100 for p in probs])))


def test_building_box_statistics_starts_no_job(spark, data_root):
    from codeplume.plans import entities

    seen = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("box"))
    spark.sparkContext.setJobGroup("box", "")
    # Reading a table's schema may take a job; a plain read shows how many.
    spark.read.parquet(f"{data_root}/sf0.001/und_entities.parquet")
    before = seen()
    entities.loc_box(spark, f"{data_root}/sf0.001")
    assert seen() == 2 * before
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_density_grid_matches_numpy(spark):
    random.seed(12)
    points = [(random.gauss(50, 20), float(random.randint(0, 9))) for _ in range(800)]
    df = spark.createDataFrame(points, "x double, y double")
    got = {(r["x_bin"], r["y_bin"]): r["count"] for r in stats.histogram_2d(df, "x", "y", 8).collect()}
    expected, _, _ = np.histogram2d(*zip(*points), bins=8)
    assert got == {(i, j): int(n) for (i, j), n in np.ndenumerate(expected) if n}


def test_approximate_reports_stay_near_the_exact_ones(spark, data_root):
    from codeplume.plans import function_metrics

    folder = f"{data_root}/sf0.001"
    functions = function_metrics.function_rows(merged_plans.tables.entities(spark, folder))
    exact, approx = function_metrics.summary_of(functions).first(), function_metrics.func_summary_approx(spark, folder).first()
    assert approx["Rows"] == exact["Rows"]
    assert approx["UniqueFiles"] == pytest.approx(exact["UniqueFiles"], rel=0.05)
    assert approx["UniqueLevel0"] == pytest.approx(exact["UniqueLevel0"], rel=0.05, abs=1)
    assert tuple(approx)[3:] == pytest.approx(tuple(exact)[3:])

    m = merged_plans.Merge.from_folder(spark, folder)
    rows = merged_plans.scored_rows(m).select("CountLineCode", "risk_score").toPandas()
    n = len(rows)
    kpi = {r["metric"]: r["value"] for r in merged_plans.risk_kpi_approx_of(m).collect()}
    assert kpi["total_loc"] == pytest.approx(rows.CountLineCode.sum())
    # A threshold within one rank percent of the 0.9 quantile leaves so many rows above it.
    low, high = (int((rows.risk_score > rows.risk_score.quantile(q)).sum()) for q in (0.91, 0.89))
    assert low <= kpi["high_risk_files"] <= high
    quadrants = merged_plans.risk_quadrant_approx_of(m).toPandas()
    above = lambda q: int(((rows.CountLineCode >= rows.CountLineCode.quantile(q)) & (rows.risk_score >= rows.risk_score.quantile(q))).sum())
    assert len(quadrants) == n and above(0.51) <= (quadrants.quadrant == "High-High").sum() <= above(0.49)


def test_a_dominant_file_is_split_in_the_merge(spark):
    from codeplume.operators.merge import ENTITY_MERGE_COLUMNS, merged_rows
    from codeplume.session import materialize

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    metrics = [f"cast(xxhash64(id) as string) as {c}" for c in ENTITY_MERGE_COLUMNS]
    entity = spark.range(0, 20_000, 1, 8).selectExpr("if(id % 3 = 0, 'hot.c', concat(id % 500, '.c')) as File", *metrics)
    clone = materialize(spark.range(500).selectExpr("if(id = 0, 'hot.c', concat(id, '.c')) as File", "id as PmdTotalTokens", "id as PmdCloneTokensSum", "0.5D as PmdCloneRatio"), "clone-ratio")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merged = merged_rows(entity, clone)
        assert len(merged.collect()) >= 20_000
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

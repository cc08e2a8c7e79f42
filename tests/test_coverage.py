"""Duplicated-token coverage: interval unions against enumerated token positions."""

import random

import pytest
from codeplume.operators.coverage import clone_ratio, clone_summary, clone_tokens, covered_length

FILE_SCHEMA = "report string, path string, totalNumberOfTokens bigint"
DUP_SCHEMA = (
    "report string, lines bigint, tokens bigint, "
    "file array<struct<path:string,line:bigint,endline:bigint,begintoken:bigint,endtoken:bigint>>, codefragment string"
)


def occ(path, begin):
    return (path, None, None, begin, None)


def brute_force(files, dups, min_lines=10):
    totals, covered = {}, {}
    for report, path, total in files:
        totals[(report, path)] = totals.get((report, path), 0) + (total or 0)
    for report, lines, tokens, occs, _ in dups:
        for o in occs:
            key = (report, o[0])
            totals.setdefault(key, 0)
            if (lines or 0) >= min_lines:
                b = o[3] or 0
                covered.setdefault(key, set()).update(range(b, b + (tokens or 0)))
    return {k: (t, len(covered.get(k, ()))) for k, t in totals.items()}


def test_interval_union_matches_enumeration_with_bucket_cuts(spark):
    random.seed(7)
    rows = []
    for _ in range(400):
        key = random.choice(["hot", "hot", "hot", "a", "b"])
        b = random.randint(-5, 300)
        rows.append((key, b, b + random.randint(-3, 60)))
    rows += [("hot", 10, 20)] * 30  # repeated interval
    df = spark.createDataFrame(rows, "k string, b bigint, e bigint")
    expected = {}
    for k, b, e in rows:
        expected.setdefault(k, set()).update(range(b, e))
    for width in (7, 64, 1 << 14):
        got = {r["k"]: r["covered"] for r in covered_length(df, ["k"], bucket_tokens=width).collect()}
        assert got == {k: len(v) for k, v in expected.items() if v}, width


def test_cpd_example(spark):
    # Two reports of three duplications; the 9-line one only registers paths.
    files = [("one", "/p/a.c", 500), ("one", "/p/b.c", 300), ("two", "/p/a.c", 500)]
    dups = [
        ("one", 20, 100, [occ("/p/a.c", 0), occ("/p/b.c", 50)], "x"),
        ("one", 12, 80, [occ("/p/a.c", 60), occ("/p/only.c", 10)], None),
        ("one", 9, 80, [occ("/p/a.c", 300), occ("/p/a.c", 390)], "y"),
    ]
    f = spark.createDataFrame(files, FILE_SCHEMA)
    d = spark.createDataFrame(dups, DUP_SCHEMA)
    ratio = {r["File"]: tuple(r)[1:] for r in clone_ratio(clone_tokens(f, d), "").collect()}
    assert ratio["/p/a.c"][:2] == (1000, 140) and ratio["/p/a.c"][2] == pytest.approx(14.0)
    assert ratio["/p/b.c"][:2] == (300, 100) and ratio["/p/b.c"][2] == pytest.approx(100 / 3)
    assert ratio["/p/only.c"] == (0, 80, 0.0)
    s = clone_summary(clone_ratio(clone_tokens(f, d), "")).first()
    assert (s["TotalFileTokens"], s["CloneUniqueTokens"]) == (1300, 320)
    assert s["CloneRatio"] == pytest.approx(24.615385, abs=1e-6)


def test_random_reports_match_brute_force(spark):
    random.seed(11)
    paths = ["/p/hot.c", "/p/a.c", "C:\\p\\a.c", "/p/b.c", None]
    files, dups = [], []
    for _ in range(60):
        files.append((random.choice(["r1", "r2"]), random.choice(paths[:4]), random.choice([None, 100, 250])))
    for _ in range(150):
        occs = [occ(random.choice(paths), random.choice([None, random.randint(0, 500)])) for _ in range(random.randint(2, 5))]
        dups.append((random.choice(["r1", "r2", "r3"]), random.choice([None, 5, 10, 30]), random.choice([None, 0, 17, 90]), occs, None))
    dups += dups[:10]  # repeated duplication rows change nothing
    f = spark.createDataFrame(files, FILE_SCHEMA)
    d = spark.createDataFrame(dups, DUP_SCHEMA)
    got = {(r["report"], r["path"]): (r["total_tokens"], r["clone_tokens"]) for r in clone_tokens(f, d, bucket_tokens=32).collect()}
    assert got == brute_force(files, dups)


def test_empty_inputs(spark):
    f = spark.createDataFrame([], FILE_SCHEMA)
    d = spark.createDataFrame([], DUP_SCHEMA)
    assert clone_tokens(f, d).count() == 0
    s = clone_summary(clone_ratio(clone_tokens(f, d))).first()
    assert tuple(s) == (0, 0, 0.0)


def test_hot_key_with_copies(spark):
    """One key carries every interval plus a large group of identical rows."""
    n = 2_000_000
    spread = spark.range(n).selectExpr("'hot' AS k", "id * 5 AS b", "id * 5 + 10 AS e")
    copies = spark.range(500_000).selectExpr("'hot' AS k", "CAST(100 AS BIGINT) AS b", "CAST(110 AS BIGINT) AS e")
    other = spark.range(1000).selectExpr("'cold' AS k", "id * 20 AS b", "id * 20 + 10 AS e")
    got = {r["k"]: r["covered"] for r in covered_length(spread.unionByName(copies).unionByName(other), ["k"]).collect()}
    assert got == {"hot": 5 * (n - 1) + 10, "cold": 1000 * 10}

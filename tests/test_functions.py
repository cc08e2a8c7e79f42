"""Column helpers against plain-Python statements of the same rules."""

import math
import re

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from codeplume.functions import (
    directory_of,
    is_hidden,
    level_columns,
    normalize_path,
    num,
    path_depth,
    top_directory,
)

PREFIX = "/var/ci/workspace/monorepo/"

# Lenient numeric reading: text cell -> expected value.
NUM_CASES = {
    "12": 12.0, " 12 ": 12.0, "12\t": 12.0, "7 ": 7.0, "1e3": 1000.0, "+5": 5.0, ".5": 0.5, "5.": 5.0,
    "-2.5": -2.5, "1E-2": 0.01, "": 0.0, "abc": 0.0, "1,000": 0.0, "1,204": 0.0, "1_000": 0.0, "nan": 0.0,
    "NaN": 0.0, "True": 0.0, "0x1F": 0.0, "1d": 0.0, "1f": 0.0, "0x1p3": 0.0, "1e400": 0.0, "inf": 0.0,
    "Infinity": 0.0, "-": 0.0, "n/a": 0.0, "#DIV/0!": 0.0, "+-5": 0.0, "1e": 0.0, ".": 0.0, None: 0.0,
}


def plain_number(text):
    if text is None:
        return 0.0
    m = re.fullmatch(r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*", text, flags=re.ASCII)
    if not m:
        return 0.0
    v = float(m.group(1))
    return v if math.isfinite(v) else 0.0


def py_normalize(p):
    s = "" if p is None else p
    s = s.replace("\\\\", "/").replace("\\", "/")
    return s[len(PREFIX):] if s.startswith(PREFIX) else s


def py_directory(f):
    if "/" not in f:
        return ""
    head = f[: f.rindex("/")]
    head = re.sub("/+", "/", head)
    return head.strip("/")


def py_hidden(f):
    return any(part.startswith(".") for part in f.split("/") if part)


def py_dir1(f):
    head = f.split("/")[0]
    return head or "root"


def py_depth(f):
    return len([p for p in f.strip("/").split("/") if p])


@pytest.mark.parametrize("as_name", [True, False])
def test_num_cases(spark, as_name):
    df = spark.createDataFrame([(k,) for k in NUM_CASES], "s string")
    arg = "s" if as_name else F.col("s")
    got = {r["s"]: r["v"] for r in df.select("s", num(arg).alias("v")).collect()}
    assert got == NUM_CASES


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eEdx ,\t", max_size=7), min_size=1, max_size=40))
def test_num_matches_plain_number_rule(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    for row in df.select("s", num("s").alias("v"), num(F.col("s")).alias("w")).collect():
        assert row["v"] == plain_number(row["s"]) == row["w"], row["s"]


PATHS = [
    "/var/ci/workspace/monorepo/core/io/a.c",
    "/var/ci/workspace/monorepo/tests\\\\export\\\\io\\\\parser.txt",
    "C:\\ci\\workspace\\monorepo\\libs\\x.h",
    "/var/ci/workspace/monorepo/.github/workflows/ci.yml",
    "/var/ci/workspace/monorepo/src/.hidden.c",
    "/var/ci/workspace/monorepo/a//b///c.c",
    "/var/ci/workspace/monorepo//lead.c",
    "/var/ci/workspace/monorepo/trail/",
    "/var/ci/workspace/monorepo/",
    "/var/ci/workspace/monorepo/var/ci/workspace/monorepo/twice.c",
    "relative/path/ü/ファイル.c",
    "top.c",
    "./x.c",
    "",
    None,
]


def _check_paths(spark, paths, as_name=True):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    arg = (lambda n: n) if as_name else F.col
    f = normalize_path(arg("p"), PREFIX)
    rows = df.select("p", f.alias("f")).select(
        "p",
        "f",
        directory_of(arg("f")).alias("dir"),
        is_hidden(arg("f")).alias("hidden"),
        top_directory(arg("f")).alias("dir1"),
        path_depth(arg("f")).alias("depth"),
    ).collect()
    for r in rows:
        f = py_normalize(r["p"])
        assert r["f"] == f
        assert r["dir"] == py_directory(f), f
        assert r["hidden"] == py_hidden(f), f
        assert r["dir1"] == py_dir1(f), f
        assert r["depth"] == py_depth(f), f


@pytest.mark.parametrize("as_name", [True, False])
def test_path_helpers_on_odd_paths(spark, as_name):
    _check_paths(spark, PATHS, as_name)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab./\\", max_size=10), min_size=1, max_size=30))
def test_path_helpers_match_rules(spark, paths):
    _check_paths(spark, paths, True)
    _check_paths(spark, paths, False)


def test_prefix_only_stripped_once_and_backslash_prefix(spark):
    df = spark.createDataFrame([("/a/b/c",), ("/ab/c",), ("x/a/b/c",), ("/it's/x",)], "p string")
    for arg in ("p", F.col("p")):
        got = [r[0] for r in df.select(normalize_path(arg, "\\a\\b")).collect()]
        assert got == ["/c", "/ab/c", "x/a/b/c", "/it's/x"]
        assert [r[0] for r in df.select(normalize_path(arg, "/")).collect()] == ["/a/b/c", "/ab/c", "x/a/b/c", "/it's/x"]
        assert [r[0] for r in df.select(normalize_path(arg, "/it's")).collect()][3] == "/x"


@pytest.mark.parametrize("as_name", [True, False])
def test_level_columns(spark, as_name):
    df = spark.createDataFrame([("/a/b/c.c",), ("x",), ("/" + "/".join(f"d{i}" for i in range(20)),)], "p string")
    rows = df.select(*level_columns("p" if as_name else F.col("p"), 16)).collect()
    assert list(rows[0])[:4] == ["a", "b", "c.c", ""]
    assert list(rows[1])[:2] == ["x", ""]
    assert list(rows[2]) == [f"d{i}" for i in range(16)]

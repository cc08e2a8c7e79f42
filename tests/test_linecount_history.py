"""Line-count and history reports on small hand-made tables."""

import pytest

from codeplume.plans import history, linecounts
from codeplume.sources.tables import MissingColumnsError
from fixtures import HISTORY_ROWS, HISTORY_SCHEMA, LINECOUNT_ROWS, LINECOUNT_SCHEMA, PREFIX


def test_linecount_summary_and_languages(spark):
    df = spark.createDataFrame(LINECOUNT_ROWS, LINECOUNT_SCHEMA)
    assert tuple(linecounts.summary_of(df).first()) == (190, 25, 15, 4)
    by = {r["language"]: (r["code"], r["share"]) for r in linecounts.by_language_of(df).collect()}
    assert by["C"][0] == 150 and by["C"][1] == pytest.approx(150 / 190)
    assert by["Python"][1] == pytest.approx(40 / 190)
    assert by["YAML"] == (0, 0.0)
    assert "SUM" not in by
    shares = {(r["language"], r["type"]): r["ratio"] for r in linecounts.stacked100_of(df).collect()}
    assert shares[("C", "code")] == pytest.approx(150 / 180)
    assert shares[("C", "comment")] == pytest.approx(20 / 180)
    assert shares[("YAML", "blank")] == 0.0
    stacked = linecounts.stacked_of(df).collect()
    assert len(stacked) == 9


def test_null_language_is_a_group_and_empty_table(spark):
    rows = LINECOUNT_ROWS + [(None, "/x", 1, 1, 7), (None, "/y", 0, 0, 3)]
    by = {r["language"]: r["code"] for r in linecounts.by_language_of(spark.createDataFrame(rows, LINECOUNT_SCHEMA)).collect()}
    assert by[None] == 10
    empty = spark.createDataFrame([], LINECOUNT_SCHEMA)
    assert tuple(linecounts.summary_of(empty).first()) == (0, 0, 0, 0)
    assert linecounts.by_language_of(empty).count() == 0


def test_dir_language_levels(spark):
    df = spark.createDataFrame(LINECOUNT_ROWS, LINECOUNT_SCHEMA)
    rows = {(r["dir1"], r["language"], r["level"]): r["code"] for r in linecounts.dir_language_of(df, PREFIX + "/").collect()}
    assert rows[("core", "C", "language")] == 150
    assert rows[("core", None, "dir")] == 150
    assert rows[("e.yml", "YAML", "language")] == 0


def test_missing_required_column(spark):
    df = spark.createDataFrame([("C", "a", 1, 2)], "language string, filename string, blank bigint, code bigint")
    with pytest.raises(MissingColumnsError, match="comment"):
        linecounts.filtered_of(df)


def test_history_delta_and_limits(spark):
    h = spark.createDataFrame(HISTORY_ROWS, HISTORY_SCHEMA)
    assert [r["delta"] for r in history.delta_of(h).orderBy("seq").collect()] == [0.0, 30.0, -40.0, 40.0]
    c = history.control_chart_of(h).first()
    assert c["n"] == 4 and c["mean"] == pytest.approx(2.5)
    assert c["std"] == pytest.approx(1.290994, abs=1e-6)
    assert c["upper"] == pytest.approx(5.081989, abs=1e-6) and c["lower"] == pytest.approx(-0.081989, abs=1e-6)
    one = history.control_chart_of(h.limit(1)).first()
    assert one["n"] == 1 and one["std"] is None and one["upper"] is None


def test_history_dates_are_text_ordered(spark):
    rows = [("2024-1-5", 1.0, None, None), ("2024-01-31", 2.0, 1.0, None), ("2024-01-31", None, None, None)]
    h = spark.createDataFrame(rows, HISTORY_SCHEMA)
    d = history.delta_of(h).orderBy("seq").collect()
    assert [r["date"] for r in d] == ["2024-01-31", "2024-01-31", "2024-1-5"]
    assert [r["delta"] for r in d] == [0.0, 0.0, -1.0]
    trend = history.trend_of(h).collect()
    assert [(r["date"], r["metric"]) for r in trend] == [
        ("2024-01-31", "AvgCyclomatic"), ("2024-01-31", "CountLineCode"), ("2024-1-5", "CountLineCode")
    ]

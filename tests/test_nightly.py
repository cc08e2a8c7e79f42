"""Metric history as a table that is input and output at once, with made-up nights."""

import os

from codeplume.plans import nightly
from codeplume.plans.report import ReportConfig
from fixtures import HISTORY_ROWS, HISTORY_SCHEMA


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_night_is_replaced_not_repeated(spark, tmp_path):
    table = str(tmp_path / "history")
    earlier = spark.createDataFrame([*HISTORY_ROWS, HISTORY_ROWS[0], ("2024-1-5", None, 1.0, None), ("2024-01-05", 1.0, 1.0, 1.0)], HISTORY_SCHEMA)
    night = lambda x, date="2024-01-05": spark.createDataFrame([(date, x, 2.0, 3.0)], HISTORY_SCHEMA)
    first = rows(nightly.add_night(spark, table, night(7.0), "2024-01-05", earlier))
    assert first == sorted([tuple(r) for r in earlier.where("date <> '2024-01-05'").collect()] + [("2024-01-05", 7.0, 2.0, 3.0)], key=repr)
    assert rows(nightly.add_night(spark, table, night(7.0), "2024-01-05")) == first
    assert len(rows(nightly.add_night(spark, table, night(8.0, "2024-01-06"), "2024-01-06"))) == len(first) + 1
    # A version that broke off is passed over and written anew.
    os.makedirs(os.path.join(table, "v000000000003"))
    assert len(rows(nightly.read_history(spark, table))) == len(first) + 1
    assert len(rows(nightly.add_night(spark, table, night(8.0, "2024-01-06"), "2024-01-06"))) == len(first) + 1


def test_limits_of_the_other_nights(spark):
    history = spark.createDataFrame([("a", 1.0, 5.0, None), ("b", 3.0, 5.0, 2.0), ("n", 5.0, 5.0, 2.0)], HISTORY_SCHEMA)
    got = {r.metric: r[1:] for r in nightly.within_limits(history, "n").collect()}
    assert got["AvgCyclomatic"] == (5.0, 5.0, 5.0, "inside") and got["PmdCloneRatio"] == (2.0, None, None, "unknown")
    assert got["CountLineCode"][3] == "above" and abs(got["CountLineCode"][2] - (2 + 2 * 2**0.5)) < 1e-12
    assert {r.status for r in nightly.within_limits(history.where("date <> 'n'"), "n").collect()} == {"unknown"}


def test_running_a_night_again_changes_nothing(spark, data_root, tmp_path):
    folder, table = os.path.join(data_root, "sf0.001"), str(tmp_path / "history")
    night = lambda: rows(nightly.run_night(spark, ReportConfig.for_folder(folder, str(tmp_path / "report")), table, "2026-01-01")[1])
    first = night()
    assert [r[4] in ("inside", "above", "below") for r in first] == [True] * 3
    history = rows(nightly.read_history(spark, table))
    assert rows(nightly.history_snapshot(spark, folder)) == history
    assert night() == first and rows(nightly.read_history(spark, table)) == history

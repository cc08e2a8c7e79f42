"""Change log of clone coverage, and pairs of files; all reports are made up for the tests."""

import os
import random

import pytest

from codeplume.plans.clones import ratio_of
from codeplume.plans.clone_details import file_pairs_of, line_ranges_of
from codeplume.operators.coverage import element_rows
from codeplume.streaming import clone_changes
from codeplume.streaming.common import read_table_stream, run_available

OCCURRENCE = "path string, line bigint, endline bigint, begintoken bigint, endtoken bigint"
DUPS = f"report string, lines bigint, tokens bigint, file array<struct<{OCCURRENCE}>>, codefragment string"
FILES = "report string, path string, totalNumberOfTokens bigint"


def made_report(name, rng):
    """Files and duplications of one report; the same file under two spellings, short duplications and missing numbers."""
    paths = [rng.choice(["/p/a.c", "/p\\a.c", f"/p/{rng.randrange(8)}.c"]) for _ in range(6)]
    files = [(name, p, rng.choice([None, 0, 500])) for p in paths[:4]]
    place = lambda: (rng.choice(paths), rng.randrange(99), rng.choice([None, 99]), rng.choice([None, rng.randrange(300)]), None)
    dups = [(name, rng.choice([None, 5, 20]), rng.choice([None, 40]), [place() for _ in range(rng.randint(2, 4))], None) for _ in range(6)]
    return files + files[:1], dups + dups[:1]


def changes(spark, reports):
    """What the log must hold: the clone table after each report against the one before."""
    out, before, files, dups = {}, {}, [], []
    for name, (f, d) in reports:
        files, dups = files + f, dups + d
        now = {r.File: r[1:] for r in ratio_of(spark.createDataFrame(files, FILES), spark.createDataFrame(dups, DUPS)).collect()}
        out |= {(name, file): row for file, row in now.items() if before.get(file) != row}
        before = now
    return out, before


def test_log_survives_a_restart(spark, tmp_path):
    rng = random.Random(4)
    reports = [(name, made_report(name, rng)) for name in ("B", "a", "é", "\uffee", "\U0001f600")]
    where = {k: str(tmp_path / k) for k in ("cpd_files.parquet", "cpd_duplications.parquet", "out", "checkpoint")}

    def arrive(some):
        spark.createDataFrame([r for _, (f, _) in some for r in f], FILES).write.mode("append").parquet(where["cpd_files.parquet"])
        spark.createDataFrame([r for _, (_, d) in some for r in d], DUPS).write.mode("append").parquet(where["cpd_duplications.parquet"])
        files, dups = (read_table_stream(spark, str(tmp_path), t) for t in ("cpd_files", "cpd_duplications"))
        run_available(clone_changes.start(files, dups, where["checkpoint"], where["out"]))

    arrive(reports[:2])
    arrive(reports[2:])
    rows = clone_changes.change_log(spark, where["out"]).collect()
    want, last = changes(spark, reports)
    got = {(r.report, r.File): (r.PmdTotalTokens, r.PmdCloneTokensSum, r.PmdCloneRatio) for r in rows}
    assert len(rows) == len(got) and got == want
    assert {r.File: tuple(r)[1:] for r in clone_changes.current_ratio(spark, where["out"]).collect()} == last


def test_log_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    from codeplume.plans.clones import clone_ratio

    last = {}
    for r in sorted(clone_changes.clone_ratio_stream_updates(spark, folder).collect()):
        last[r.File] = tuple(r)[1:]
    assert last == {r.File: tuple(r) for r in clone_ratio(spark, folder).collect()}


def test_pairs_of_a_very_wide_duplication(spark):
    place = lambda p: (p, 1, 5, 0, None)
    wide = [place(f"/p/{i:04d}.c") for i in range(3000)]
    rows = [("r", 20, 7, wide, None), ("r", 20, 7, wide, None), ("s", 20, None, [place("/p/0001.c"), place("/p\\0000.c"), place("/p/0001.c")], None)]
    pairs = file_pairs_of(spark.createDataFrame(rows, DUPS))
    assert pairs.count() == 3000 * 2999 // 2
    assert tuple(pairs.where("file_a = '/p/0000.c' AND file_b = '/p/0001.c'").first())[2:] == (2, 7)
    assert pairs.where("file_a >= file_b OR duplications > 2").isEmpty()


@pytest.mark.parametrize("bucket", [4, 1 << 14])
def test_line_ranges_over_bucket_edges(spark, bucket):
    spans = [(1, 5), (6, 9), (11, 11), (20, 40), (22, 30), (41, 41), (50, 49), (None, 3), (60, None)]
    rows = [("r", 20, 1, [("/p/a.c", a, b, 0, None), ("/p/b.c", a, b, 0, None)], None) for a, b in spans] + [("r", 9, 1, [("/p/a.c", 1, 99, 0, None)], None)]
    got = line_ranges_of(spark.createDataFrame(rows, DUPS), bucket_lines=bucket).collect()
    assert sorted(map(tuple, got)) == [(f, a, b) for f in ("/p/a.c", "/p/b.c") for a, b in ((1, 9), (11, 11), (20, 41))]


def test_figures_of_files_are_not_computed_one_by_one(spark):
    files = spark.createDataFrame([("b", "/p/a.c", 3), ("a", "/p/a.c", 4), ("c", "/p/a.c", 0), ("c", "/p/n.c", 0)], FILES)
    dups = spark.createDataFrame([("b", 20, 2, [("/p/a.c", 1, 9, 0, None), ("/p/a.c", 1, 9, 1, None)], None)], DUPS)
    latest = spark.createDataFrame([("/p/a.c", 2, "Z", 10, 1), ("/p/z.c", 1, "Z", 5, 0)], clone_changes.CHANGES)
    log = clone_changes.changes_of(element_rows(files, dups), latest)
    assert sorted(map(tuple, log.collect())) == [("/p/a.c", 3, "a", 14, 1), ("/p/a.c", 4, "b", 17, 4), ("/p/n.c", 1, "c", 0, 0)]
    # Python for each of a million files takes longer than everything else.
    plan = log._jdf.queryExecution().toString()
    assert "InPandas" not in plan and "InArrow" not in plan and "Python" not in plan


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    out = str(tmp_path)
    batches = [element_rows(spark.createDataFrame([(r, "/p/a.c", 3)], FILES), spark.createDataFrame([], DUPS)) for r in ("a", "b")]
    write = clone_changes._writer(out, None)
    for number in (0, 1, 1):
        write(batches[number], number)
    assert sorted(tuple(r)[1:4] for r in clone_changes.change_log(spark, out).collect()) == [(1, "a", 3), (2, "b", 6)]
    assert [tuple(r)[:2] for r in clone_changes.current_ratio(spark, out).collect()] == [("/p/a.c", 6)]

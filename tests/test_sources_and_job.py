"""Readers (CSV, XML reports) and the whole report job on small made-up inputs."""

import os

import pytest
from pyspark.sql import functions as F

from codeplume.operators.coverage import clone_ratio, clone_tokens
from codeplume.plans.report import TASK_ORDER, ReportConfig, ReportJob, run_report
from codeplume.sources import read_cpd_reports, read_entity_csv, read_linecount_csv
from codeplume.sources.tables import MissingColumnsError
from fixtures import ENTITY_ROWS, PREFIX, entity_csv

# Two made-up duplication reports: the first in a default namespace with a
# CDATA fragment that contains element-like text, the second with a prefixed
# namespace listing one file again.
REPORT_ONE = """<?xml version="1.0" encoding="UTF-8"?>
<pmd-cpd xmlns="https://example.org/cpd">
  <file path="/p/a.c" totalNumberOfTokens="500"/>
  <file path="/p/b.c" totalNumberOfTokens="300"/>
  <duplication lines="20" tokens="100">
    <file begintoken="0" line="1" path="/p/a.c"/>
    <file begintoken="50" line="4" path="/p/b.c"/>
    <codefragment><![CDATA[ <file path="/p/ghost.c" totalNumberOfTokens="9"/> ]]></codefragment>
  </duplication>
  <duplication lines="12" tokens="80"><file begintoken="60" path="/p/a.c"/><file begintoken="10" path="/p/only.c"/></duplication>
  <duplication lines="9" tokens="80"><file begintoken="300" path="/p/a.c"/><file begintoken="390" path="/p/a.c"/></duplication>
</pmd-cpd>
"""
REPORT_TWO = """<n:pmd-cpd xmlns:n="https://example.org/cpd"><n:file path="/p/a.c" totalNumberOfTokens="500"/></n:pmd-cpd>
"""
REPORT_EMPTY = """<pmd-cpd></pmd-cpd>
"""
# Deliberately cut off mid-document (made up for the test).
REPORT_TRUNCATED = """<pmd-cpd><file path="/p/z.c" totalNumberOfTokens="5"/><duplication lines="20" tokens="3"><file begintoken="0" path="/p/z.c"/>
"""


def write(path, text):
    path.write_text(text)
    return str(path)


def test_xml_reports(spark, tmp_path):
    one = write(tmp_path / "one.xml", REPORT_ONE)
    two = write(tmp_path / "two.xml", REPORT_TWO)
    empty = write(tmp_path / "empty.xml", REPORT_EMPTY)
    files, dups = read_cpd_reports(spark, [one, two, empty, one])
    ratio = {r["File"]: tuple(r)[1:3] for r in clone_ratio(clone_tokens(files, dups), None).collect()}
    assert ratio == {"/p/a.c": (1000, 140), "/p/b.c": (300, 100), "/p/only.c": (0, 80)}
    reports = {r["report"] for r in files.select("report").distinct().collect()}
    assert len(reports) == 2 and all(r.endswith(("one.xml", "two.xml")) for r in reports)


def test_truncated_report_fails(spark, tmp_path):
    bad = write(tmp_path / "bad.xml", REPORT_TRUNCATED)
    files, dups = read_cpd_reports(spark, [bad])
    with pytest.raises(Exception):
        dups.collect()


def test_entity_csv_keeps_text(spark, tmp_path):
    df = read_entity_csv(spark, entity_csv(tmp_path / "und.csv"))
    rows = df.collect()
    assert len(rows) == len(ENTITY_ROWS)
    assert rows[1]["File"] == "/home/dev/proj/core\\\\b.c"
    assert rows[2]["CountLineComment"] == "n/a"
    assert rows[4]["AvgCyclomatic"] in ("", None)
    assert "CountStmt" in df.columns


def test_linecount_csv_requires_columns(spark, tmp_path):
    p = write(tmp_path / "cloc.csv", "language,filename,blank,code\nC,a.c,1,2\n")
    with pytest.raises(MissingColumnsError, match="comment"):
        read_linecount_csv(spark, p)


def test_source_settings(tmp_path):
    from codeplume.sources import Source

    for name in ("a.xml", "b.xml"):
        write(tmp_path / name, REPORT_EMPTY)
    a, b = f"{tmp_path}/a.xml", f"{tmp_path}/b.xml"
    for setting in (f"{tmp_path}/*.xml,{a}", f"{a}:{b}", [a, b], f"{b} , {a}"):
        assert Source.of(setting) == Source((a, b))
    assert Source.of(f"{a}:{tmp_path}/c.xml").remarks("report") == [f"no report at {tmp_path}/c.xml"]
    for word in (None, "", "NONE", "-", " false ", ["none"]):
        assert not Source.of(word) and Source.of(word).remarks("report") == ["no report configured"]
    remote = "hdfs://namenode:8020/cpd/*.xml"
    assert Source.of(f"{remote},{a}").locations == (a, remote)


@pytest.mark.parametrize("cut", ["", "<?xml version='1.0'?>\n<pmd-cpd>\n<file path='/p/a.c' totalNumberOfTokens='9'/>\n", "<pmd-cpd>\n<file path='/p/a.c' "])
def test_cut_off_report_fails_the_task(spark, tmp_path, cut):
    (tmp_path / "cpd").mkdir()
    write(tmp_path / "cpd" / "one.xml", REPORT_ONE)
    write(tmp_path / "cpd" / "two.xml", cut)
    out = tmp_path / "out"
    rows = {r["Task"]: r for r in run_report(spark, ReportConfig(output=str(out), cpd_reports=f"{tmp_path}/cpd/*.xml")).status(spark).collect()}
    assert rows["pmd"]["Executed"] and not rows["pmd"]["Success"] and "two.xml" in rows["pmd"]["Message"]
    assert not os.path.exists(out / "pmd")


def test_csv_cells_survive_the_job(spark, tmp_path):
    """Names with quotes, line breaks, backslashes and outer spaces, made up for the test."""
    import csv

    names = ['/p/b.c ', ' /p/"q".c', "/p/two\nlines.c", "/p/plain.c"]
    with open(tmp_path / "und.csv", "w", newline="") as fh:
        csv.writer(fh).writerows([["Kind", "File", "CountLineCode"], *[["Code File", n, "3"] for n in names]])
    got = {}
    for kind in ("parquet", "csv"):
        out = str(tmp_path / kind)
        run_report(spark, ReportConfig(output=out, entities=str(tmp_path / "und.csv"), output_format=kind))
        table = f"{out}/und/und_metrics"
        df = spark.read.options(header=True, escape='"', multiLine=True).csv(table) if kind == "csv" else spark.read.parquet(table)
        got[kind] = sorted(r.File for r in df.collect())
    assert got["csv"] == got["parquet"] == sorted(names)


def _inputs(tmp_path):
    """Made-up entity, line-count, report and history files for a whole run."""
    und = entity_csv(tmp_path / "und.csv")
    cloc = write(
        tmp_path / "cloc.csv",
        "language,filename,blank,comment,code\nC,/home/dev/proj/core/a.c,10,20,100\nPython,/home/dev/proj/t.py,5,5,40\nSUM,,15,25,140\n",
    )
    (tmp_path / "cpd").mkdir()
    write(tmp_path / "cpd" / "one.xml", REPORT_ONE.replace("/p/", "/home/dev/proj/core/"))
    write(tmp_path / "cpd" / "two.xml", REPORT_TWO.replace("/p/", "/home/dev/proj/core/"))
    hist = write(tmp_path / "history.csv", "date,CountLineCode,AvgCyclomatic,PmdCloneRatio\n2024-01-01,100,1,5\n2024-01-03,90,4,7\n2024-01-02,130,3,6\n")
    return und, cloc, f"{tmp_path}/cpd/*.xml", hist


def status_rows(spark, outcome):
    return {r["Task"]: (r["Executed"], r["Success"], r["Outputs"]) for r in outcome.status(spark).collect()}


def test_full_run_and_rerun(spark, tmp_path):
    und, cloc, cpd, hist = _inputs(tmp_path)
    out = str(tmp_path / "out")
    config = ReportConfig(output=out, entities=und, linecounts=cloc, cpd_reports=cpd, history=hist, prefix=PREFIX)
    outcome = run_report(spark, config)
    status = status_rows(spark, outcome)
    assert list(status) == TASK_ORDER or set(status) == set(TASK_ORDER)
    assert all(e and s for e, s, _ in status.values()), status
    assert outcome.exit_code == 0
    merge = spark.read.parquet(f"{out}/und_pmd_merge")
    assert merge.where(F.col("File") == "/core/only.c").count() == 1
    summary = spark.read.parquet(f"{out}/summary_cloc").first()
    assert tuple(summary) == (140, 25, 15, 2)
    assert os.path.isdir(f"{out}/visualizations/loc_delta")
    again = run_report(spark, config)
    assert again.exit_code == 0
    assert spark.read.parquet(f"{out}/und/und_metrics").count() == len(ENTITY_ROWS)


def test_partial_run_and_failures(spark, tmp_path):
    und, cloc, cpd, hist = _inputs(tmp_path)
    partial = run_report(spark, ReportConfig(output=str(tmp_path / "p"), entities=und, linecounts="none", cpd_reports="-", prefix=PREFIX))
    status = status_rows(spark, partial)
    assert status["cloc"] == (False, True, 0) and status["pmd"] == (False, True, 0)
    assert status["und"][:2] == (True, True) and status["visualize"][:2] == (True, True)
    assert not os.path.exists(tmp_path / "p" / "und_pmd_merge")
    assert partial.exit_code == 0

    broken = write(tmp_path / "broken.csv", "language,filename,blank,code\nC,a.c,1,2\n")
    bad = run_report(spark, ReportConfig(output=str(tmp_path / "b"), entities=und, linecounts=broken, cpd_reports=cpd, prefix=PREFIX))
    status = status_rows(spark, bad)
    assert status["cloc"][:2] == (True, False)
    assert status["pmd"][:2] == (True, True)
    assert bad.exit_code == 0
    msg = [r["Message"] for r in bad.status(spark).collect() if r["Task"] == "cloc"][0]
    assert "comment" in msg

    nothing = run_report(spark, ReportConfig(output=str(tmp_path / "n"), entities="false", linecounts=None, cpd_reports=""))
    assert nothing.exit_code == 1 and nothing.status_path is None
    assert not os.path.exists(tmp_path / "n" / "summary_report")


def test_truncated_report_fails_pmd_task_without_writing(spark, tmp_path):
    und, cloc, _, _ = _inputs(tmp_path)
    (tmp_path / "badcpd").mkdir()
    write(tmp_path / "badcpd" / "bad.xml", REPORT_TRUNCATED)
    out = tmp_path / "t"
    outcome = run_report(spark, ReportConfig(output=str(out), entities=und, cpd_reports=f"{tmp_path}/badcpd/*.xml", prefix=PREFIX))
    status = status_rows(spark, outcome)
    assert status["pmd"][:2] == (True, False)
    assert not os.path.exists(out / "pmd")


def test_csv_output_format_and_command_line(spark, tmp_path):
    from codeplume.__main__ import main

    und, cloc, cpd, hist = _inputs(tmp_path)
    out = tmp_path / "csvout"
    outcome = run_report(
        spark,
        ReportConfig(output=str(out), entities=und, linecounts=cloc, cpd_reports=cpd, history=hist, prefix=PREFIX, output_format="csv"),
    )
    status = status_rows(spark, outcome)
    assert all(e and s for e, s, _ in status.values()), status
    header = open([os.path.join(out / "summary_cloc", f) for f in os.listdir(out / "summary_cloc") if f.endswith(".csv")][0]).readline()
    assert header.strip() == "CountLineCode,CountLineComment,CountLineBlank,Files"
    code = main([und, "none", "-", str(tmp_path / "cli"), PREFIX, "--max-level", "1"])
    assert code == 0
    levels = {r["Level"] for r in spark.read.parquet(str(tmp_path / "cli" / "file_metrics_hierarchy" / "hierarchy")).collect()}
    assert levels == {0, 1}
    assert main(["none", "none", "none", str(tmp_path / "cli2")]) == 1


def test_extra_export_columns_are_kept(spark):
    from codeplume.plans import entities
    from fixtures import entity_frame

    und = entity_frame(spark).withColumn("RatioCommentToCountLine", F.lit("50"))
    norm = entities.normalized_entities(und, PREFIX)
    assert norm.columns[-1] == "RatioCommentToCountLine"
    nodes = {r["id"]: r["colour"] for r in entities.treemap_of(norm, "line_comment", None).collect()}
    assert nodes["core"] == 50.0


def test_workbook_tasks_skip_without_usable_rows(spark, tmp_path):
    # A made-up export whose only file row is hidden and which has no function rows.
    p = write(
        tmp_path / "hidden.csv",
        "Kind,File,LongName,CountLineCode,CountLine,CountLineComment\nCode File,/home/dev/proj/.ci/x.c,x,7,7,0\nClass,/home/dev/proj/a.c,C,1,1,0\n",
    )
    outcome = run_report(spark, ReportConfig(output=str(tmp_path / "s"), entities=p, prefix=PREFIX))
    rows = {r["Task"]: r for r in outcome.status(spark).collect()}
    for task in ("file_metrics_excel", "func_metrics_excel"):
        assert (rows[task]["Executed"], rows[task]["Success"], rows[task]["Outputs"]) == (False, True, 0)
        assert "skipped" in rows[task]["Message"]
    assert rows["und"]["Success"] and outcome.exit_code == 0


def test_export_without_file_column_skips_merge(spark, tmp_path):
    und = write(tmp_path / "nofile.csv", "Kind,Name,CountLineCode\nCode File,a.c,10\nFunction,f,3\n")
    (tmp_path / "cpd").mkdir()
    write(tmp_path / "cpd" / "one.xml", REPORT_ONE)
    out = tmp_path / "nf"
    outcome = run_report(spark, ReportConfig(output=str(out), entities=und, cpd_reports=f"{tmp_path}/cpd/*.xml"))
    rows = {r["Task"]: r for r in outcome.status(spark).collect()}
    assert rows["pmd"]["Success"] and "merge skipped" in rows["pmd"]["Message"]
    assert os.path.isdir(out / "pmd" / "pmd_clone_ratio") and not os.path.exists(out / "und_pmd_merge")


def test_summary_over_file_rows_only(spark):
    from codeplume.plans import entities
    from fixtures import entity_frame

    s = entities.summary_of(entity_frame(spark), file_rows_only=True).first()
    assert tuple(s)[:4] == (4, 167, 229, 20)


def test_absent_columns_and_intermediates(spark, tmp_path):
    """A made-up export without kinds and essential complexity: all rows merge, no charts of the absent metric."""
    from codeplume.session import shared_root

    scratch = os.path.join(shared_root(spark).removeprefix("file:"), "report-tables")
    kept = lambda: set(os.listdir(scratch)) if os.path.isdir(scratch) else set()
    before = kept()
    und = write(tmp_path / "und.csv", "File,CountLineCode,AvgCyclomatic\n/p/a.c,10,2\n/p/x.c,3,1\n")
    (tmp_path / "cpd").mkdir()
    write(tmp_path / "cpd" / "one.xml", REPORT_ONE)
    out = tmp_path / "out"
    outcome = run_report(spark, ReportConfig(output=str(out), entities=und, cpd_reports=f"{tmp_path}/cpd/*.xml", prefix=None))
    assert status_rows(spark, outcome)["visualize"][:2] == (True, True)
    merge = {r["File"]: r["CountLineCode"] for r in spark.read.parquet(f"{out}/und_pmd_merge").collect()}
    assert merge == {"/p/a.c": "10", "/p/x.c": "3", "/p/b.c": None, "/p/only.c": None}
    # Without kinds no row is known to be a file, so there is no treemap.
    assert os.path.exists(out / "und" / "und_file") and not [p for p in os.listdir(out / "und") if p.startswith("treemap")]
    charts = set(os.listdir(out / "visualizations"))
    assert "cyclomatic_box" in charts and not charts & {"essential_violin", "essential_hist", "merge_top_essential"}
    assert kept() == before


def test_the_entity_export_is_read_once(spark, tmp_path, monkeypatch):
    und, cloc, cpd, _ = _inputs(tmp_path)
    reads, read = [], ReportJob.read_entities
    monkeypatch.setattr(ReportJob, "read_entities", lambda job: reads.append(job) or read(job))
    outcome = run_report(spark, ReportConfig(output=str(tmp_path / "out"), entities=und, linecounts=cloc, cpd_reports=cpd, prefix=PREFIX))
    assert all(r.success for r in outcome.results) and len(reads) == 1


def test_tasks_read_only_the_rows_of_their_kind(spark, tmp_path):
    job = ReportJob(spark, ReportConfig(output=str(tmp_path / "out"), entities=_inputs(tmp_path)[0], prefix=PREFIX))
    job.task_und([])
    for kind, table in (("File", "und_file"), ("Function", "und_func")):
        rows, prefix = job.entity_table(kind)
        assert prefix is None and rows.inputFiles() and all(f"/{table}/" in f for f in rows.inputFiles())
    job.scratch.remove()

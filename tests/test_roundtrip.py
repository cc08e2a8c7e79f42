"""The tools' own formats read back equal to the Parquet tables they were written from."""

import os
from xml.sax.saxutils import quoteattr

import pandas as pd
from codeplume.operators.coverage import clone_ratio, clone_tokens
from codeplume.plans import entities
from codeplume.sources import read_cpd_reports, read_entity_csv
from codeplume.sources.tables import ENTITY_COLUMNS
from tablecompare import diff_tables


def text(v):
    return str(int(v)) if isinstance(v, float) and v.is_integer() else str(v)


def attrs(**kv):
    return " ".join(f"{k}={quoteattr(text(v))}" for k, v in kv.items() if v is not None and not pd.isna(v))


def write_reports(folder, files_pdf, dups_pdf, target):
    """One XML report per report name, with its file list and duplications."""
    names = {}
    for i, report in enumerate(sorted(set(files_pdf["report"]) | set(dups_pdf["report"]))):
        lines = ['<?xml version="1.0" encoding="UTF-8"?>', '<pmd-cpd xmlns="https://example.org/cpd">']
        for row in files_pdf[files_pdf["report"] == report].itertuples():
            lines.append(f"  <file {attrs(path=row.path, totalNumberOfTokens=row.totalNumberOfTokens)}/>")
        for row in dups_pdf[dups_pdf["report"] == report].itertuples():
            lines.append(f"  <duplication {attrs(lines=row.lines, tokens=row.tokens)}>")
            for o in row.file:
                lines.append(f"    <file {attrs(path=o['path'], line=o['line'], endline=o['endline'], begintoken=o['begintoken'], endtoken=o['endtoken'])}/>")
            lines.append("  </duplication>")
        lines.append("</pmd-cpd>")
        path = os.path.join(target, f"report{i}.xml")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        names[path] = report
    return names


def same(a, b):
    problems = diff_tables(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])
    assert not problems, problems


def test_xml_reports_equal_element_tables(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    files = spark.read.parquet(f"{folder}/cpd_files.parquet")
    dups = spark.read.parquet(f"{folder}/cpd_duplications.parquet")
    names = write_reports(folder, files.toPandas(), dups.toPandas(), str(tmp_path))
    xfiles, xdups = read_cpd_reports(spark, list(names), names)
    same(clone_tokens(xfiles, xdups), clone_tokens(files, dups))
    same(clone_ratio(clone_tokens(xfiles, xdups)), clone_ratio(clone_tokens(files, dups)))


def test_entity_csv_equals_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    und = spark.read.parquet(f"{folder}/und_entities.parquet")
    pdf = und.toPandas()
    path = str(tmp_path / "und.csv")
    pdf.to_csv(path, index=False)
    back = read_entity_csv(spark, path)
    same(entities.summary_of(back), entities.summary_of(und))
    same(entities.kind_split_of(back).groupBy("split").count(), entities.kind_split_of(und).groupBy("split").count())
    assert back.columns[: len(ENTITY_COLUMNS)] == ENTITY_COLUMNS
    assert back.count() == und.count()

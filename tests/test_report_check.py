"""Check of duplication reports, and reports written from tables; all reports are made up for the tests."""

import pyarrow as pa
import pytest

from codeplume.sources import read_cpd_reports
from codeplume.sources.cpd_check import UnreadableReportError, _read, check_reports, require_readable
from codeplume.sources.cpd_export import write_reports

WHOLE = """<?xml version="1.0" encoding="UTF-8"?>
<!-- made > for the test -->
<n:pmd-cpd xmlns:n="https://example.org/cpd"><n:file path="/p/a.c"/>
<n:file path="/p/b.c"></n:file><n:duplication lines="12"><n:file path="/p/a.c"/><n:file path="/p/b.c"/>
<n:codefragment><![CDATA[ <file/> a->b ]]></n:codefragment></n:duplication></n:pmd-cpd>"""

# Each is cut off or damaged somewhere else.
DAMAGED = {
    "after_duplication": WHOLE[: WHOLE.index("</n:pmd-cpd>")],
    "after_file": WHOLE[: WHOLE.index("<n:duplication")],
    "inside_tag": WHOLE[: WHOLE.index(' lines="12"')],
    "inside_text": WHOLE[: WHOLE.index(" a->b")],
    "before_last_sign": WHOLE[:-1],
    "second_root": WHOLE + "<more/>",
    "plain": "no report",
    "blank": " \n",
    "empty": "",
}


def test_reports_are_judged_by_their_content(spark, tmp_path):
    sound = {"whole": WHOLE, "line_end": WHOLE + "\n", "comment": WHOLE + "<!-- end -->", "nothing": "<pmd-cpd/>", "windows": WHOLE.replace("\n", "\r\n")}
    for name, text in {**sound, **DAMAGED}.items():
        (tmp_path / f"{name}.xml").write_bytes(text.encode())
    rows = {r.file.rpartition("/")[2].removesuffix(".xml"): r[1:] for r in check_reports(spark, [str(tmp_path)]).collect()}
    assert rows == {n: (True, 2, 1) for n in sound} | {"nothing": (True, 0, 0)} | {n: (False, None, None) for n in DAMAGED}


def test_a_report_in_many_splits(spark, tmp_path):
    elements = "".join(f'<file path="/p/{i}.c" totalNumberOfTokens="{i}"/>' + "\n" * (i % 3) for i in range(30_000))
    (tmp_path / "long.xml").write_text(f"<pmd-cpd>{elements}</pmd-cpd>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert tuple(check_reports(spark, [str(tmp_path)]).first())[1:] == (True, 30_000, 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_unreadable_reports_are_named(spark, tmp_path):
    for i in range(4):
        (tmp_path / f"{i}.xml").write_text(WHOLE if i == 2 else WHOLE[:-9])
    paths = [str(tmp_path / f"{i}.xml") for i in range(4)]
    require_readable(spark, paths[2:3])
    with pytest.raises(UnreadableReportError, match=r"0\.xml, \S+1\.xml and 1 more$"):
        require_readable(spark, paths, named=2)


def test_written_reports_are_read_back_unchanged(spark, tmp_path):
    path = "/p/ \"a\",\n<b> &amp; 'c'\\d\té\r\u2028 "
    files = [("r/1.xml", path, 9), ("r/1.xml", "/p/b.c", None), ("r/1.xml", "/p/b.c", None), ("é:2", "/p/b.c", 5)]
    place = (path, 1, 2, None, 4)
    dups = [("r/1.xml", 12, 50, [place, ("/p/b.c", None, None, 0, None)], " if (a < b && c > d) {\n\tx = \"]]>\";\n}"), ("r/3", None, None, [place, place], None)]
    occurrence = "path string, line bigint, endline bigint, begintoken bigint, endtoken bigint"
    f = spark.createDataFrame(files, "report string, path string, totalNumberOfTokens bigint")
    d = spark.createDataFrame(dups, f"report string, lines bigint, tokens bigint, file array<struct<{occurrence}>>, codefragment string")
    write_reports(f, d, str(tmp_path / "out"))
    places = sorted(map(str, (tmp_path / "out").glob("*/part-*")))
    assert len(places) == 3
    require_readable(spark, places)
    found, again = read_cpd_reports(spark, places)
    listed = sorted(((r.path, r.totalNumberOfTokens) for r in found.collect()), key=repr)
    nested = [(o[0], None) for r in dups for o in r[3]]
    assert listed == sorted([r[1:] for r in files] + nested, key=repr)
    assert sorted((tuple(r)[1:] for r in again.collect()), key=repr) == sorted((r[1:] for r in dups), key=repr)


def test_code_is_written_as_it_is_where_xml_allows(spark, tmp_path):
    # Code made up for the test; only the second and third would change in a CDATA section.
    code = ["if (a < b && c > d) {\n\tx = \"&lt;\";\n}", "a[b[0]]>1 < 2", "x < 1;\r\ny", None]
    f = spark.createDataFrame([("r", "/p/a.c", 1)], "report string, path string, totalNumberOfTokens bigint")
    place = "array(named_struct('path', '/p/a.c', 'begintoken', 0L, 'endtoken', 1L, 'line', 1L, 'endline', 1L)) AS file"
    d = spark.createDataFrame([(c,) for c in code], "codefragment string").selectExpr("'r' AS report", "12L AS lines", "50L AS tokens", place, "codefragment")
    write_reports(f, d, str(tmp_path / "out"))
    (place,) = (tmp_path / "out").glob("*/part-*")
    require_readable(spark, [str(place)])
    text = place.read_bytes().decode()
    assert text.count("<![CDATA[") == 1 and f"<codefragment><![CDATA[{code[0]}]]></codefragment>" in text
    assert sorted(map(str, code)) == sorted(str(r.codefragment) for r in read_cpd_reports(spark, [str(place)])[1].collect())


def test_only_split_reports_are_passed_on():
    text = WHOLE.encode()
    pieces = text.split(b">")[:-1]
    rows = lambda length: pa.RecordBatch.from_pydict({"file": ["r"] * len(pieces), "size": [len(text)] * len(pieces), "block": [0] * len(pieces), "length": [length] * len(pieces), "piece": pieces})
    (whole,) = _read(iter([rows(len(text))]))
    assert whole.to_pylist() == [dict.fromkeys(["size", "block", "at", "piece"]) | {"file": "r", "readable": True, "files": 2, "duplications": 1}]
    (part,) = _read(iter([rows(len(text) - 1)]))
    assert part["piece"].to_pylist() == [text[:-1]] and part["readable"].to_pylist() == [None]

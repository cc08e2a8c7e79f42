"""Duplication tables as XML reports, for tools that read the detector's own format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that an XML document cannot hold, not even escaped.
_FORBIDDEN = r"[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]"

# Characters with a meaning in XML, or that a reader would turn into a space.
_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\\t", "&#9;"), ("\\n", "&#10;"), ("\\r", "&#13;")]


def _clean(text: str) -> str:
    """SQL for a text in which characters that XML forbids are U+FFFD."""
    return f"regexp_replace({text}, '{_FORBIDDEN}', '\\uFFFD')"


def _escaped(text: str) -> str:
    """SQL for a text inside an element or attribute."""
    out = _clean(text)
    for plain, escape in _ESCAPES:
        out = f"replace({out}, '{plain}', '{escape}')"
    return out


def _section(text: str) -> str:
    """SQL for a long text inside an element: a CDATA section, which needs no escapes, unless that would change the text."""
    return f"IF(contains({text}, ']]>') OR contains({text}, '\\r'), {_escaped(text)}, concat('<![CDATA[', {_clean(text)}, ']]>'))"


def _attributes(source: str, names: list[str]) -> str:
    """SQL for the attributes of an element; null ones are left out."""
    values = {n: _escaped(f"{source}path") if n == "path" else f"CAST({source}{n} AS STRING)" for n in names}
    return ", ".join(f"""coalesce(concat(' {n}="', {v}, '"'), '')""" for n, v in values.items())


def report_lines(files: DataFrame, duplications: DataFrame) -> DataFrame:
    """The text of every report, line by line: ``report, part, line``; ``part`` orders the lines.

    A report has one element per row of either table, each starting a line.
    """
    listed = files.selectExpr("report", "1 AS part", f"concat('<file', {_attributes('', ['path', 'totalNumberOfTokens'])}, '/>') AS line")
    place = _attributes("o.", ["begintoken", "endtoken", "line", "endline", "path"])
    found = duplications.selectExpr(
        "report",
        "2 AS part",
        f"concat('<duplication', {_attributes('', ['lines', 'tokens'])}, '>', "
        f"array_join(transform(file, o -> concat('<file', {place}, '/>')), ''), "
        f"coalesce(concat('<codefragment>', {_section('codefragment')}, '</codefragment>'), ''), '</duplication>') AS line",
    )
    ends = files.select("report").union(duplications.select("report")).distinct()
    ends = ends.selectExpr("report", """inline(array(struct(0 AS part, '<?xml version="1.0" encoding="UTF-8"?><pmd-cpd>' AS line), struct(3 AS part, '</pmd-cpd>' AS line)))""")
    return ends.unionByName(listed).unionByName(found)


def write_lines(lines: DataFrame, output: str, *names: str, together: bool = False) -> None:
    """Write ``line`` in the order of ``part`` to one file for each value of ``names``, in folders named by them.

    ``together`` says that the lines of each file are in one partition already.
    """
    ordered = (lines if together else lines.repartition(*names)).sortWithinPartitions(*names, "part")
    ordered.select(*names, F.col("line").alias("value")).write.partitionBy(*names).text(output)


def write_reports(files: DataFrame, duplications: DataFrame, output: str) -> None:
    """Write one XML report per report name, in the new folder ``output/report=<name>``.

    A report is written by one task, which streams it, as it is one file.
    """
    write_lines(report_lines(files, duplications), output, "report")

"""Copy-paste-detector XML reports as the two element tables.

A report is one XML document whose root holds ``<file path=...
totalNumberOfTokens=...>`` elements and ``<duplication lines tokens>``
elements, each with two or more nested ``<file path begintoken>``
occurrences.  Spark's XML source reads every report in parallel, one row per
element (``rowTag``), with namespaces ignored; the report a row came from is
taken from the scan's file metadata.

``rowTag=file`` also yields the occurrences nested in duplications.  They carry no token total, so they add 0 tokens but
register their path in that report.  Text inside CDATA is not parsed as
elements.  A malformed element fails the read (``FAILFAST``).  A report that is
cut off between elements, or empty, has none: check with
``cpd_check.require_readable`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("_path", T.StringType()),
        T.StructField("_totalNumberOfTokens", T.LongType()),
    ]
)

DUPLICATION_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("_lines", T.LongType()),
        T.StructField("_tokens", T.LongType()),
        T.StructField(
            "file",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("_path", T.StringType()),
                        T.StructField("_line", T.LongType()),
                        T.StructField("_endline", T.LongType()),
                        T.StructField("_begintoken", T.LongType()),
                        T.StructField("_endtoken", T.LongType()),
                    ]
                )
            ),
        ),
        T.StructField("codefragment", T.StringType()),
    ]
)


def _reader(spark: SparkSession, row_tag: str, schema: T.StructType):
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreNamespace", True)
        .option("mode", "FAILFAST")
        .option("ignoreSurroundingSpaces", False)
        .schema(schema)
    )


def read_cpd_reports(
    spark: SparkSession, paths: list[str], report_names: dict[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(files, duplications)`` element tables of the given XML reports.

    ``files``: ``report, path, totalNumberOfTokens``.  ``duplications``:
    ``report, lines, tokens, file array<struct<path, line, endline,
    begintoken, endtoken>>, codefragment``.  ``report`` is the report's file
    path, or the name ``report_names`` gives it.
    """
    unique = sorted(set(paths))
    report = F.col("_metadata.file_path")
    if report_names:
        # Names may be keyed by the path as given; Spark reports local files as file:/...
        mapping = F.create_map(*[x for k, v in report_names.items() for x in (F.lit(k), F.lit(v))])
        local = F.regexp_replace(report, "^file:(//)?", "")
        report = F.coalesce(mapping[report], mapping[local], report)

    files = _reader(spark, "file", FILE_ELEMENT_SCHEMA).load(unique).select(
        report.alias("report"),
        F.col("_path").alias("path"),
        F.col("_totalNumberOfTokens").alias("totalNumberOfTokens"),
    )
    dups = _reader(spark, "duplication", DUPLICATION_ELEMENT_SCHEMA).load(unique).select(
        report.alias("report"),
        F.col("_lines").alias("lines"),
        F.col("_tokens").alias("tokens"),
        F.transform(
            F.coalesce(F.col("file"), F.array()),
            lambda o: F.struct(
                o["_path"].alias("path"),
                o["_line"].alias("line"),
                o["_endline"].alias("endline"),
                o["_begintoken"].alias("begintoken"),
                o["_endtoken"].alias("endtoken"),
            ),
        ).alias("file"),
        F.col("codefragment"),
    )
    return files, dups

"""Check that duplication reports are complete before they are analysed.

A report is judged by its content alone: it is readable if it is one complete,
well-formed XML document.  An incremental parser reads it piece by piece, so
memory does not grow with the report.

Spark's text source delivers the pieces from any file system, cut after every
``>``.  A report that Spark reads whole is parsed by the task that reads it and
not shuffled.  The pieces of a report that is split are brought together, sorted
and parsed in one task, different reports in different ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_SCHEMA = "file string, readable boolean, files bigint, duplications bigint"

# A report's result, or a part of a report that has none yet.
READ_SCHEMA = "file string, size bigint, block bigint, at bigint, piece binary, readable boolean, files bigint, duplications bigint"
_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
READ_FIELDS = [pa.field(name, _TYPES[kind]) for name, kind in map(str.split, READ_SCHEMA.split(", "))]


class UnreadableReportError(ValueError):
    """Duplication reports that are not complete XML documents."""


class ReportReader:
    """Parses one report in pieces and counts the elements below its root."""

    def __init__(self, size: int):
        self.size, self.read, self.depth, self.sound = size, 0, 0, True
        self.counts = {"file": 0, "duplication": 0}
        self.parser = expat.ParserCreate(namespace_separator=" ")
        self.parser.StartElementHandler = self._start
        self.parser.EndElementHandler = self._end

    def _start(self, name: str, attributes: dict) -> None:
        local = name.rpartition(" ")[2]
        if self.depth == 1 and local in self.counts:
            self.counts[local] += 1
        self.depth += 1

    def _end(self, name: str) -> None:
        self.depth -= 1

    def feed(self, pieces: list[bytes]) -> None:
        """The next pieces; a ``>`` follows each, but for one that ends the file."""
        data = b">".join([*pieces, b""])
        self.read += len(data)
        self._parse(data if self.read <= self.size else data[:-1])

    def _parse(self, data: bytes, last: bool = False) -> None:
        try:
            if self.sound:
                self.parser.Parse(data, last)
        except expat.ExpatError:
            self.sound = False

    def result(self) -> tuple[bool, int | None, int | None]:
        self._parse(b"", True)
        return (True, *self.counts.values()) if self.sound else (False, None, None)


def _row(*values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, READ_FIELDS)], schema=pa.schema(READ_FIELDS))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int]]:
    """Neighbouring rows of the same split of a file: its name, first row and end."""
    names = batch.column("file").dictionary_encode()
    codes, blocks = names.indices.to_numpy(), batch.column("block").to_numpy()
    changes = np.flatnonzero((np.diff(codes) != 0) | (np.diff(blocks) != 0)) + 1
    starts = [0, *changes.tolist(), len(codes)] if len(codes) else []
    for a, b in zip(starts, starts[1:]):
        yield names.dictionary[int(codes[a])].as_py(), a, b


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge reports that were not split where they are read; join the pieces of the others to larger ones, numbered by ``at``."""
    name, reader, at = None, None, 0
    for batch in batches:
        for file, a, b in _runs(batch):
            pieces, size = batch.column("piece").slice(a, b - a), batch.column("size")[a].as_py()
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), pieces), b">")[0].as_py()
            if batch.column("length")[a].as_py() < size:
                at += 1
                yield _row(file, size, batch.column("block")[a].as_py(), at, joined, None, None, None)
                continue
            if file != name:
                if reader:
                    yield _row(name, None, None, None, None, *reader.result())
                name, reader = file, ReportReader(size)
            reader.feed([joined])
    if reader:
        yield _row(name, None, None, None, None, *reader.result())


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every report: as it was judged before, or from its pieces, which pass by in order."""
    name, reader = None, None

    def row(*values) -> pa.RecordBatch:
        return _row(*values[:1], None, None, None, None, *values[1:]).select(["file", "readable", "files", "duplications"])

    for batch in batches:
        for i in range(batch.num_rows):
            file, size, piece = (batch.column(c)[i].as_py() for c in ("file", "size", "piece"))
            if piece is None:
                yield batch.slice(i, 1).select(["file", "readable", "files", "duplications"])
                continue
            if file != name:
                if reader:
                    yield row(name, *reader.result())
                name, reader = file, ReportReader(size)
            reader.feed([piece])
    if reader:
        yield row(name, *reader.result())


def check_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file, readable, files, duplications`` of every report at ``paths`` (files or folders).

    ``files`` and ``duplications`` count the elements directly below the root
    and are null for an unreadable report.  An empty file is unreadable.
    """
    paths = sorted(set(paths))
    text = spark.read.option("lineSep", ">").option("recursiveFileLookup", True).text(paths)
    # Spark reads nothing from empty files, so these are only in the listing.
    every = spark.createDataFrame([(f,) for f in text.inputFiles()], "file string")
    pieces = text.select(
        F.input_file_name().alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_length").alias("length"),
        F.col("value").cast("binary").alias("piece"),
    )
    ordered = pieces.mapInArrow(_read, READ_SCHEMA).repartition("file").sortWithinPartitions("file", "block", "at")
    judged = ordered.mapInArrow(_judged, CHECK_SCHEMA)
    joined = every.distinct().join(judged, "file", "left")
    return joined.select("file", F.coalesce("readable", F.lit(False)).alias("readable"), "files", "duplications")


def require_readable(spark: SparkSession, paths: list[str], named: int = 20) -> None:
    """Raise ``UnreadableReportError`` unless every report is readable; the message names up to ``named`` of them."""
    bad = check_reports(spark, paths).where("NOT readable").select("file")
    first = [r.file for r in bad.orderBy("file").limit(named + 1).collect()]
    if first:
        more = "" if len(first) <= named else f" and {bad.count() - named} more"
        raise UnreadableReportError("unreadable duplication reports: " + ", ".join(first[:named]) + more)

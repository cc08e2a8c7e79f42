"""Removal of passages of whole lines that repeat across documents.

A passage is a run of lines with at least ``LEAST_BYTES`` bytes: one long line
or several short ones.  Every text is covered by its shortest passages, one
from each line on and one up to each line.  Together those inside a run of
lines cover the run, so whatever passage two documents share is found whole,
wherever it begins or ends.  Of every passage that occurs more than once, the
first document's copy stays and the others go, after a byte comparison with the
copy that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.storage import table, temporary_tables, written
from codeplume.llm.words import slices, span_hashes, text_bytes

# Fewest bytes of a passage that may be removed.
LEAST_BYTES = 40

PASSAGES = "start bigint, stop bigint, hash bigint"


def shortest_passages(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The shortest passages from and up to each line of all texts: text number, first and last byte in the text, hash."""
    data, bounds = text_bytes(texts)
    filled = np.flatnonzero(np.diff(bounds))
    ends = np.union1d(np.flatnonzero(data == 10) + 1, bounds[filled + 1])
    starts = np.union1d(np.flatnonzero(data == 10) + 1, bounds[filled])
    starts = starts[: len(ends)] if not len(data) or starts[-1] < len(data) else starts[:-1]
    if not len(ends):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    owner = np.searchsorted(bounds, starts, "right") - 1
    # A text's last line counts like one that ends in a line break.
    stop = ends - (data[ends - 1] == 10)
    line = np.arange(len(starts))
    last = np.searchsorted(stop, starts + LEAST_BYTES)
    first = np.searchsorted(starts, stop - LEAST_BYTES, "right") - 1
    # Most passages up to a line are also the shortest from their first line on.
    new = (first >= 0) & (last[first] != line)
    begin, end = np.concatenate([line, first[new]]), np.concatenate([last, line[new]])
    begin, end = begin[end < len(line)], end[end < len(line)]
    inside = owner[begin] == owner[end]
    begin, end = begin[inside], end[inside]
    base = bounds[owner[begin]]
    return owner[begin], starts[begin] - base, stop[end] - base, span_hashes(data, starts[begin], stop[end]).view(np.int64)


def _passage_rows(rows: DataFrame) -> DataFrame:
    """``(id, start, stop, hash)`` of every passage that is compared."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            owner, *numbers = shortest_passages(b.column("text"))
            columns = [b.column("id").take(pa.array(owner)), *[pa.array(x, pa.int64()) for x in numbers]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "stop", "hash"])

    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, {PASSAGES}")


def _cut_out(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The byte ranges of ``text`` given as ``start:stop`` numbers in one list."""

    def one(t, s):
        raw = t.encode()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(s[::2], s[1::2])]

    return pd.Series([one(t, s) for t, s in zip(text, spans)])


def _without(text: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.DataFrame:
    """``text`` without the passages that equal their copy byte for byte, and the number of lines removed."""
    out, removed = [], []
    for t, at, same in zip(text, starts, copies):
        n = 0
        if t is not None and at is not None:
            raw, kept, done, last = t.encode(), [], 0, -1
            for a, c in sorted(zip(at, same)):
                c = c.encode()
                end = a + len(c)
                # Passages overlap; one may add lines to those that went before it.
                if end > last and raw[a:end] == c and raw[a - 1 : a] in (b"", b"\n") and raw[end : end + 1] in (b"", b"\n"):
                    kept.append(raw[done:a])
                    n += raw.count(b"\n", max(a, done), end) + 1
                    # The line break goes with the passage.
                    last, done = end, end + (raw[end : end + 1] == b"\n")
            t = b"".join([*kept, raw[done:]]).decode() if n else t
        out.append(t)
        removed.append(n)
    return pd.DataFrame({"text": out, "removed": removed})


def _removals(rows: DataFrame) -> DataFrame:
    """For every document with repeated passages: where each starts, and the copy that stays elsewhere."""
    passages = written(_passage_rows(rows), "line-passages")
    first = passages.groupBy("hash").agg(F.expr("min(struct(id, start, stop)) as keep"), F.expr("max(struct(id, start, stop)) as other")).where("keep < other")
    first = written(first.select("hash", "keep"), "line-keepers")
    # Texts are joined by merging at every size: the lists of passages grow with them.
    # One text per repeated passage, cut from the document that keeps it.
    wanted = first.groupBy("keep.id").agg(F.expr("collect_list(struct(keep.start, keep.stop, hash)) as spans"))
    copies = (
        wanted.hint("merge")
        .join(rows, "id")
        .withColumn("copies", F.pandas_udf(_cut_out, "array<string>")("text", F.expr("flatten(transform(spans, s -> array(s.start, s.stop)))")))
        .selectExpr("inline(arrays_zip(spans.hash, copies))")
        .toDF("hash", "copy")
    )
    # Written, so that Spark can split a passage that very many documents have.
    copies = written(copies.groupBy("hash").agg(F.min("copy").alias("copy")), "line-copies")
    # In lines that repeat one after another, the passage that stays overlaps its next copies, which must stay too.
    later = "struct(id, start) > struct(keep.id, keep.start) and not (id = keep.id and start < keep.stop)"
    repeats = passages.join(first, "hash").where(later).select("hash", "id", "start").distinct()
    removals = (
        repeats.join(copies, "hash")
        .groupBy("id")
        .agg(F.expr("collect_list(struct(start, copy)) as removals"))
        .select(F.col("id").alias("removal_id"), F.col("removals.start").alias("removal_starts"), F.col("removals.copy").alias("removal_copies"))
    )
    return written(removals, "line-removals", keep=True)


def dedup_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", removed_column: str | None = None) -> DataFrame:
    """``documents`` with repeated passages removed from ``text_column``.

    The copy in the document with the smallest id stays, or its first copy
    there; rows that share an id count as one document.  Null texts stay null,
    rows without an id stay as they are, and a document may end up empty.  All
    other columns are kept; ``removed_column`` adds the number of removed
    lines.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    with temporary_tables(documents.sparkSession):
        removals = _removals(rows)
    # The whole document travels as one column, so its own column names cannot clash.
    whole = documents.select(F.struct("*").alias("document"))
    joined = whole.join(removals.hint("merge"), F.col(f"document.{id_column}") == F.col("removal_id"), "left")
    without = F.pandas_udf(_without, "struct<text string, removed long>")
    joined = joined.withColumn("result", without(F.col(f"document.{text_column}"), "removal_starts", "removal_copies"))
    columns = [(F.col("result.text") if c == text_column else F.col(f"document.`{c}`")).alias(c) for c in documents.columns]
    return joined.select(*columns, *([F.col("result.removed").alias(removed_column)] if removed_column else []))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier document has, and how many lines went."""
    return dedup_lines(table(spark, folder, "documents").select("doc_id", "text"), removed_column="lines_removed")

"""Removal of word passages that an earlier document already has.

Every run of ``size`` words is an edge of a De Bruijn graph, leading from its
first ``size - 1`` words to its last.  Edges are found by hash, and each that
more than one document holds points to its source: its place in the document
with the smallest id.  A document's edges whose sources follow one another, too,
form a path without branches, which is compacted into one span with one source.
Joins with the texts then compare every span with its source before its words
are removed.

Edges are dealt by hash in packed blocks, about ten bytes for each, into as many
buckets as the size of the texts asks for: a task holds one bucket at a time.  A passage
repeated within a block of documents is settled there, so even one that a large
part of all documents holds reaches its bucket as a few entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.storage import table, written
from codeplume.llm.words import mix, slices, windows, words

_U = np.uint64
# Text whose edges make up one bucket; they take about three times its bytes.
BUCKET_BYTES = 16 << 20

EDGE_BLOCK = "bucket int, settled boolean, ids binary, counts binary, starts binary, hashes binary, source_ids binary, source_starts binary"
REPEATS = "bucket int, ids binary, starts binary, source_ids binary, source_starts binary"
SPANS = "id bigint, start bigint, words bigint, source_id bigint, source_start bigint"


def _runs(x: np.ndarray) -> np.ndarray:
    """Index of the first element of every run of equal values."""
    return np.flatnonzero(np.diff(x, prepend=~x[:1]) != 0) if len(x) else np.zeros(0, np.int64)


def find_repeats(h: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose hash also occurs under a smaller id, and for each the entry that is its source.

    The source is the hash's first place in the document with the smallest id.
    """
    order = np.argsort(h, kind="stable")
    same = h[order[1:]] == h[order[:-1]]
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(h) else np.zeros(0, bool)
    order = order[twice]
    order = order[np.lexsort((starts[order], ids[order], h[order]))]
    first = _runs(h[order])
    source = np.repeat(order[first], np.diff(np.append(first, len(order))))
    later = ids[order] > ids[source]
    return order[later], source[later]


def edge_blocks(b: pa.RecordBatch, size: int, buckets: int) -> Iterator[tuple]:
    """Packed edges of some documents, one row per bucket, and one row of what repeats among them."""
    w = words(b.column("text"))
    at, h = windows(w, size)
    owner = w.owner[at]
    ids, starts = b.column("id").to_numpy(zero_copy_only=False).astype(np.int64)[owner], (at - w.first[owner]).astype(np.int32)
    repeat, source = find_repeats(h, ids, starts)
    for k, own, at, source_ids, source_at in by_document(ids[repeat], starts[repeat], ids[source], starts[source], buckets):
        yield k, True, own, None, at, None, source_ids, source_at
    open_ = np.ones(len(h), bool)
    open_[repeat] = False
    left = np.flatnonzero(open_)
    bucket = (h[left] % _U(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int32)
    left = left[np.argsort(bucket, kind="stable")]
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for k, part in enumerate(np.split(left, ends[:-1])):
        if len(part):
            first = _runs(owner[part])
            counts = np.diff(np.append(first, len(part))).astype(np.int32)
            own = starts[part]
            yield k, False, ids[part[first]], counts, own.astype(np.uint16) if own.max() < 1 << 16 else own, h[part], None, None


def _column(values: list, kind: pa.DataType) -> pa.Array:
    return pa.array([v.tobytes() if isinstance(v, np.ndarray) else v for v in values], kind)


def by_document(ids: np.ndarray, starts: np.ndarray, source_ids: np.ndarray, source_starts: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Repeated edges dealt by their document, one row per bucket that gets any."""
    bucket = (mix(ids.view(_U)) % _U(buckets)).astype(np.int32)
    order = np.lexsort((starts, ids, bucket))
    for part in np.split(order, _runs(bucket[order])[1:]):
        if len(part):
            yield int(bucket[part[0]]), ids[part], starts[part], source_ids[part], source_starts[part]


def bucket_count(rows: DataFrame) -> int:
    """Buckets for the edges of these texts, and at least one for every shuffle partition."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def repeated_edges(rows: DataFrame, size: int, buckets: int) -> DataFrame:
    """For documents ``(id, text)``: their runs of ``size`` words that a smaller id has too, with sources."""
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 6]
    names = [x.split()[0] for x in EDGE_BLOCK.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Larger blocks settle more repeats at once.
        for b in slices(batches, "text", most=8 << 20):
            for row in edge_blocks(b, size, buckets):
                yield pa.RecordBatch.from_arrays([_column([v], kind) for v, kind in zip(row, kinds)], names)

    def match(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        out, entries = [], []
        for r in group.to_pylist():
            if r["settled"]:
                out.append([r[c] for c in ("bucket", "ids", "starts", "source_ids", "source_starts")])
                continue
            h, counts = np.frombuffer(r["hashes"], _U), np.frombuffer(r["counts"], np.int32)
            starts = np.frombuffer(r["starts"], np.int32 if len(r["starts"]) == 4 * len(h) else np.uint16)
            entries.append((h, np.repeat(np.frombuffer(r["ids"], np.int64), counts), starts.astype(np.int32)))
        if entries:
            h, ids, starts = (np.concatenate(x) for x in zip(*entries))
            repeat, source = find_repeats(h, ids, starts)
            out += by_document(ids[repeat], starts[repeat], ids[source], starts[source], buckets)
        columns = zip(*out) if out else [[]] * 5
        return pa.table([_column(list(c), kind) for c, kind in zip(columns, [pa.int32(), *[pa.binary()] * 4])], REPEATS.replace(" int", "").replace(" binary", "").split(", "))

    edges = rows.where("id is not null and text is not null").mapInArrow(cut, EDGE_BLOCK)
    return edges.repartitionById(buckets, "bucket").groupBy("bucket").applyInArrow(match, REPEATS)


def compact(ids: np.ndarray, starts: np.ndarray, source_ids: np.ndarray, source_starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join edges that follow one another, in the document and at the source, into paths.

    Returns id, first edge, number of edges, source id and source start of each.
    """
    order = np.lexsort((starts, ids))
    ids, starts, source_ids, source_starts = (x[order] for x in (ids, starts, source_ids, source_starts))
    breaks = (np.diff(ids) != 0) | (np.diff(starts) != 1) | (np.diff(source_starts) != 1) | (np.diff(source_ids) != 0)
    first = np.concatenate([[0], np.flatnonzero(breaks) + 1])
    return ids[first], starts[first], np.diff(np.append(first, len(starts))), source_ids[first], source_starts[first]


def repeated_spans(rows: DataFrame, size: int) -> DataFrame:
    """Spans of words that an earlier document has: ``id, start, words, source_id, source_start``."""

    def paths(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        kinds = {"ids": np.int64, "starts": np.int32, "source_ids": np.int64, "source_starts": np.int32}
        arrays = [np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in kinds.items()]
        ids, start, edges, source, at = compact(*arrays)
        return pa.table([pa.array(x, pa.int64()) for x in (ids, start, edges + size - 1, source, at)], SPANS.replace(" bigint", "").split(", "))

    buckets = bucket_count(rows)
    edges = repeated_edges(rows, size, buckets).repartitionById(buckets, "bucket")
    return edges.groupBy("bucket").applyInArrow(paths, SPANS)


def span_digest(tokens: list[bytes], start: int, n: int) -> bytes:
    """What two spans are compared by: a 256-bit digest of their words."""
    return hashlib.sha256(b" ".join(tokens[start : start + n])).digest()


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 13) -> DataFrame:
    """``(id_column, n_words, n_removed, kept_text)`` of every document.

    A word goes if it lies in a run of ``size`` words that also starts in a
    document with a smaller id.  Runs are judged on the texts as given.
    ``kept_text`` has the other words joined by single spaces.  Null texts have
    no words; rows without an id keep all words and are no source; rows that
    share an id do not count as earlier than one another.  Ids are whole
    numbers; other columns are not read.
    """
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    spans = written(repeated_spans(rows, size), "passage-spans")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for i, text, asked in zip(f.source_id, f.text, f.asked):
                tokens = text.encode().split()
                pairs = [(int(x["source_start"]), int(x["words"])) for x in asked]
                yield pd.DataFrame({"source_id": i, "source_start": [a for a, _ in pairs], "words": [n for _, n in pairs], "digest": [span_digest(tokens, *p) for p in pairs]})

    asked = spans.select("source_id", "source_start", "words").distinct().groupBy("source_id").agg(F.expr("collect_list(struct(source_start, words)) as asked"))
    texts = asked.join(rows.where("text is not null"), F.expr("source_id = id")).select("source_id", "text", "asked")
    sources = written(texts.mapInPandas(read, "source_id bigint, source_start bigint, words bigint, digest binary"), "passage-sources")

    known = spans.join(sources, ["source_id", "source_start", "words"])
    known = known.groupBy("id").agg(F.expr("collect_list(struct(start, words, digest)) as spans"))
    known = written(known.selectExpr("id as span_id", "spans.start as start", "spans.words as n", "spans.digest as digest"), "passage-removals")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            out = []
            for text, *span in zip(*(b.column(c) for c in ("text", "start", "n", "digest"))):
                tokens = (text.as_py() or "").encode().split()
                total = len(tokens)
                if span[0].is_valid:
                    gone = np.zeros(total, bool)
                    for start, n, digest in zip(*(x.as_py() for x in span)):
                        if not gone[start : start + n].all() and span_digest(tokens, start, n) == digest:
                            gone[start : start + n] = True
                    tokens = [t for t, g in zip(tokens, gone) if not g]
                out.append((total, total - len(tokens), b" ".join(tokens).decode()))
            n, removed, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    joined = rows.join(known, F.expr("id = span_id"), "left").select("id", "text", "start", "n", "digest")
    return joined.mapInArrow(strip, "id bigint, n_words bigint, n_removed bigint, kept_text string").withColumnRenamed("id", id_column)


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many an earlier document has, and a digest of the rest."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept_text, 256) as kept_sha256")

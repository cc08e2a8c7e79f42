"""Near duplicates by SimHash fingerprints, searched with vantage-point trees.

A text's fingerprint has 64 bits, each decided by a vote of the hashes of its
word shingles.  Two texts are linked if their fingerprints differ in a few bits.

The distances of whole fingerprints from a vantage point all lie close to 32,
so a tree over them could prune next to nothing.  A fingerprint is therefore
taken in four parts of 16 bits, each with a tree of its own: if two fingerprints
differ in at most ``d`` bits, one of any three parts differs in at most
``d // 3``.  A tree's node splits the values of its part by their distance from a
vantage point.  By the triangle inequality, a value inside can only be close to
one outside if it lies at the boundary; such values are also sent to the outer
shard.  Every close pair so meets in a shard, where whole fingerprints are compared.

A part has 65,536 values at most, so the trees are bounded whatever the number
of documents.  A shard that stays large is dealt again by the other three parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.components import components
from codeplume.llm.storage import table, written
from codeplume.llm.words import slices

_U = np.uint64
PARTS, PART_BITS = 4, 16
SEED = 42
# Fingerprints in a shard before it is split, and before it is dealt by the other parts too.
SHARD, LARGE_SHARD = 2048, 1 << 15
# A part's tree has about so many shards at most.
SHARDS = 1 << 11
# Shingles hashed, and fingerprints dealt, at a time.
BLOCK = 1 << 16
# Pairs compared at a time.
PAIRS = 1 << 19


def fingerprint(text: str | None, size: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are separated by ASCII white space and lower-cased (A-Z).  A text of
    fewer than ``size`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(size, len(words)) - 1 :] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(last), BLOCK):
        spans = zip(first[i : i + BLOCK].tolist(), last[i : i + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last)).view(">u8")[0])


def fingerprints(documents: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint's bits as a signed number."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            prints = np.array([fingerprint(t.as_py(), size) for t in b.column("text")], _U)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(vote, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def vantage_shards(weights: np.ndarray, reach: int, most: int = SHARD) -> list[np.ndarray]:
    """Shards of values such that any two with at most ``reach`` different bits share one.

    ``weights`` holds the number of fingerprints with each value.  Shards above
    ``most`` fingerprints are split as far as that helps.
    """
    stack, shards = [np.flatnonzero(weights)], []
    while stack:
        values = stack.pop()
        total, best = int(weights[values].sum()), None
        if total > most:
            # Of a few vantage points, the one that leaves the least to its larger side.
            for v in values[[0, len(values) // 2, -1]]:
                distance = np.bitwise_count(values ^ v)
                radius = int(np.searchsorted(np.cumsum(np.bincount(distance, weights[values])), total / 2))
                for r in (radius - 1, radius):
                    # Values inside that lie at the boundary also go to the outer side.
                    inner, outer = values[distance <= r], values[distance > r - reach]
                    larger = max(weights[inner].sum(), weights[outer].sum())
                    if larger < 0.95 * total and (best is None or larger < best[0]):
                        best = larger, inner, outer
        if best:
            stack += best[1:]
        else:
            shards.append(values)
    return shards


class Forest(NamedTuple):
    """For each part, the shards of every value: ``shards[start[value]:start[value + 1]]``; and which shards are large."""

    start: list[np.ndarray]
    shards: list[np.ndarray]
    large: np.ndarray

    @classmethod
    def grown(cls, weights: np.ndarray, reach: int, most: int = SHARD, large: int = LARGE_SHARD) -> "Forest":
        starts, lists, sizes = [], [], []
        for w in weights:
            shards = vantage_shards(w, reach, max(most, int(w.sum()) // SHARDS))
            number = np.repeat(np.arange(len(shards)) + len(sizes), [len(s) for s in shards])
            values = np.concatenate([*shards, np.zeros(0, np.int64)]).astype(np.int64)
            order = np.argsort(values, kind="stable")
            starts.append(np.searchsorted(values[order], np.arange(len(w) + 1)))
            lists.append(number[order].astype(np.int64))
            sizes += [w[s].sum() for s in shards]
        return cls(starts, lists, np.array(sizes) > large)

    def places(self, prints: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Every shard of every fingerprint in one part's tree, as ``(index of the fingerprint, shard)``."""
        values = part_values(prints, part)
        first, n = self.start[part][values], np.diff(self.start[part])[values]
        at = np.repeat(np.arange(len(prints)), n)
        return at, self.shards[part][np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + first[at]]

    def dealt(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(index of the fingerprint, shard)``, large shards dealt again by the other parts."""
        found = []
        for part in range(PARTS):
            at, shard = self.places(prints, part)
            large = self.large[shard]
            found.append((at[~large], shard[~large]))
            for other in range(PARTS):
                if other != part and large.any():
                    inner, second = self.places(prints[at[large]], other)
                    found.append((at[large][inner], (shard[large][inner] + 1) * len(self.large) + second))
        return tuple(np.concatenate(x) for x in zip(*found))


def part_values(prints: np.ndarray, part: int) -> np.ndarray:
    return (prints >> _U(PART_BITS * part) & _U((1 << PART_BITS) - 1)).astype(np.int64)


def close_groups(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of different fingerprints connected by close pairs, as ``(member, first member)`` for all but the first."""
    step = max(1, PAIRS // max(1, len(prints)))
    close = np.zeros(len(prints), bool)
    for i in range(0, len(prints), step):
        close[i : i + step] = (np.bitwise_count(prints[i : i + step, None] ^ prints) <= distance).sum(axis=1) > 1
    left, members, firsts = prints[close], [np.zeros(0, _U)], [np.zeros(0, _U)]
    while len(left):
        first, edge, left = left[0], left[:1], left[1:]
        while len(edge) and len(left):
            step = max(1, PAIRS // len(left))
            near = (np.bitwise_count(left[:, None] ^ edge[:step]) <= distance).any(axis=1)
            edge = np.concatenate([edge[step:], left[near]])
            members.append(left[near])
            firsts.append(np.full(int(near.sum()), first))
            left = left[~near]
    return np.concatenate(members), np.concatenate(firsts)


def fingerprint_links(distinct: DataFrame, distance: int, most: int = SHARD, large: int = LARGE_SHARD) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints which differ in at most ``distance`` bits.

    ``distinct`` has every ``fingerprint`` once.
    """
    spark = distinct.sparkSession
    mask = (1 << PART_BITS) - 1
    parts = ", ".join(f"struct({p} as part, shiftrightunsigned(fingerprint, {PART_BITS * p}) & {mask} as value)" for p in range(PARTS))
    counts = distinct.selectExpr(f"inline(array({parts}))").groupBy("part", "value").count().toArrow()
    weights = np.zeros((PARTS, 1 << PART_BITS), np.int64)
    weights[counts["part"].to_numpy(), counts["value"].to_numpy()] = counts["count"].to_numpy()
    forest = spark.sparkContext.broadcast(Forest.grown(weights, distance // (PARTS - 1), most, large))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("fingerprint").to_numpy().view(_U)
            for i in range(0, len(every), BLOCK):
                prints = every[i : i + BLOCK]
                at, shard = forest.value.dealt(prints)
                order = np.argsort(shard, kind="stable")
                at, shard = at[order], shard[order]
                first = np.flatnonzero(np.diff(shard, prepend=-1))
                packed = [p.tobytes() for p in np.split(prints[at], first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(shard[first], pa.int64()), pa.array(packed, pa.binary())], ["shard", "prints"])

    def link(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        prints = np.frombuffer(b"".join(group.column("prints").to_pylist()), _U)
        members, firsts = close_groups(prints, distance)
        return pa.table({"a": pa.array(firsts.view(np.int64)), "b": pa.array(members.view(np.int64))})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard bigint, prints binary")
    # A fixed number of partitions: the rows are few, but comparing them is the work.
    spread = dealt.repartition(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
    return written(spread.groupBy("shard").applyInArrow(link, "a bigint, b bigint"), "fingerprint-links")


def similar_fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, distance: int = 4) -> DataFrame:
    """``(id_column, fingerprint, component_id)`` of every document.

    ``fingerprint`` has 16 hex digits.  ``component_id`` is the smallest id that
    can be reached over fingerprints with at most ``distance`` different bits.
    Null texts and texts without words have fingerprint zero and are linked like
    any other.  Rows without an id get the id of their group, if that has one.
    Repeated rows are in one group, and other columns are not read.
    """
    found = written(fingerprints(documents, id_column, text_column, size), "fingerprints")
    first = written(found.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(first, distance))
    placed = first.join(roots, F.col("fingerprint") == F.col("node"), "left").selectExpr("fingerprint", "first", "coalesce(root, fingerprint) as root")
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written, so that Spark can split a fingerprint that very many documents have.
    groups = written(placed.join(least, "root").selectExpr("fingerprint as own", "component_id"), "fingerprint-groups")
    joined = found.join(groups, F.col("fingerprint") == F.col("own"))
    return joined.selectExpr(f"id as `{id_column}`", "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint", "component_id")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents by fingerprints of their four-word shingles."""
    return similar_fingerprints(table(spark, folder, "documents"), size=4, distance=4)

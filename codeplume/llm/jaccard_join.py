"""Join of documents whose sets of word shingles are similar by Jaccard's measure.

Every set is also a point: its shingles are hashed into groups, and the group
counts are its coordinates.  Two sets share at most the sum of the smaller of
their counts in each group, which rules most pairs out without their shingles.

The points are indexed by a tree of two levels.  A node holds the sets that
have one of their rarest shingles in common, and keeps a box around them: the
largest counts, their sums and the range of sizes.  It bounds what a set can
share with any of the others; a set that cannot be similar to anything in the
rest of the box leaves the node.  Similar sets always meet in a node: ordered from
rare to common by any fixed order, each has a common shingle among the first
``n - ceil(t * n) + 1``.

Equal sets are one point.  In a node with many similar sets all are first
compared with the one that has the fewest rarer shingles; only pairs that this
leaves in different components are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.components import components
from codeplume.llm.storage import cleaned_shuffles, table, written
from codeplume.llm.words import mix, slices, windows, words

_U = np.uint64
# Counting cells that tell rare shingles from common ones, in blocks of rows.
CELLS, CELL_BLOCK = 1 << 22, 1 << 11
# Groups that shingles are hashed into for the points.
GROUPS = 16


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as ``(text number, 52-bit hash)``, sorted.

    Words are lower-cased (A-Z).  A text of fewer than ``size`` words, but at
    least one, has its whole sequence as its only shingle.  At most 4,096 texts.
    """
    w = words(texts, lower=True)
    at, hashes = windows(w, size)
    owner = w.owner[at]
    for short in range(1, size):
        docs = np.flatnonzero(w.counts == short)
        total = np.full(len(docs), short, _U)
        for j in range(short):
            total = mix(total + w.hash[w.first[docs] + j])
        owner, hashes = np.concatenate([owner, docs]), np.concatenate([hashes, total])
    keys = np.sort(owner.astype(_U) << _U(52) | hashes >> _U(12))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0] if len(keys) else keys
    return (keys >> _U(52)).astype(np.int64), keys & _U((1 << 52) - 1)


def rarity(rows: DataFrame, size: int) -> np.ndarray:
    """For every counting cell, the bit length of the number of sets with a shingle in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int32)
        for b in slices(batches, "text"):
            _, h = shingle_sets(b.column("text"), size)
            cells, n = np.unique(h & _U(CELLS - 1), return_counts=True)
            total[cells.astype(np.int64)] += n.astype(np.int32)
        cells = np.flatnonzero(total)
        if len(cells):
            blocks, first = np.unique(cells // CELL_BLOCK, return_index=True)
            parts = np.split(np.column_stack([cells % CELL_BLOCK, total[cells]]).astype(np.int32), first[1:])
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "counts"])

    def add(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        pairs = np.concatenate([np.frombuffer(x.as_py(), np.int32).reshape(-1, 2) for x in group.column("counts")])
        sums = np.bincount(pairs[:, 0], pairs[:, 1], CELL_BLOCK)
        bits = np.ceil(np.log2(sums + 1)).astype(np.uint8)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary())})

    counted = rows.select("text").mapInArrow(count, "block bigint, counts binary")
    out = np.zeros(CELLS, np.uint8)
    with cleaned_shuffles(rows.sparkSession):
        blocks = counted.groupBy("block").applyInArrow(add, "block bigint, bits binary").collect()
    for r in blocks:
        out[r.block * CELL_BLOCK : (r.block + 1) * CELL_BLOCK] = np.frombuffer(r.bits, np.uint8)
    return out


def points(rows: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """Per row of ``(id, text)``: ``id, n, node, groups, keys``.

    ``n`` is the number of shingles, ``node`` a hash of the whole set (null
    without words), ``groups`` the point and ``keys`` the rarest shingles.
    """
    cells = rows.sparkSession.sparkContext.broadcast(rarity(rows, size))
    num, den = share

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            owner, h = shingle_sets(b.column("text"), size)
            docs = b.num_rows
            n = np.bincount(owner, minlength=docs)
            first = np.concatenate([[0], np.cumsum(n)])
            sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(h + _U(1)))])
            node = mix(sums[first[1:]] - sums[first[:-1]] + n.astype(_U)).view(np.int64)
            groups = np.bincount(owner * GROUPS + (h >> _U(48)).astype(np.int64), minlength=docs * GROUPS)
            rare = cells.value[(h & _U(CELLS - 1)).astype(np.int64)].astype(_U)
            order = np.sort(owner.astype(_U) << _U(52) | rare << _U(46) | h & _U((1 << 46) - 1))
            prefix = np.where(n > 0, n - -(-num * n // den) + 1, 0)
            place = np.arange(len(order)) - first[owner]
            keys = (order[place < prefix[owner]] & _U((1 << 52) - 1)).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("id"),
                    pa.array(n, pa.int64()),
                    pa.array(node, pa.int64(), mask=n == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(docs + 1, dtype=np.int32) * GROUPS), pa.array(groups, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys, pa.int64())),
                ],
                ["id", "n", "node", "groups", "keys"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sets, f"id {id_type}, n bigint, node bigint, groups array<int>, keys array<bigint>")


def _shared(a: str, b: str) -> str:
    """SQL for the sum of the smaller counts of two points."""
    return " + ".join(f"least({a}[{i}], {b}[{i}])" for i in range(GROUPS))


def _boxes(held: DataFrame) -> DataFrame:
    """``key, box`` of every node with at least two sets: their number, the range and sum of their sizes, and the
    largest values and sums of their counts, of which the last is the number of shingles from the key on."""
    counts = [f"groups[{i}]" for i in range(GROUPS)] + ["n - place"]
    most, total = (", ".join(f"{f}({c})" for c in counts) for f in ("max", "sum"))
    box = f"struct(count(*) as size, min(n) as fewest, max(n) as largest, sum(n) as n, array({most}) as most, array({total}) as total)"
    return held.groupBy("key").agg(F.expr(box).alias("box")).where("box.size > 1")


def _within_reach(share: tuple[int, int]) -> str:
    """SQL condition that a set can be similar to another one in its node's ``box``.

    Another set has at most the largest count of the box, and at most what the
    box's sum leaves beside the set's own count.  Its size is bounded below in
    the same way.  Of two sets in a node, these bounds are the other set.
    """
    num, den = share
    other = lambda i, own: f"least({own}, box.most[{i}], box.total[{i}] - ({own}))"
    common = " + ".join(other(i, f"groups[{i}]") for i in range(GROUPS))
    size = "greatest(box.fewest, box.n - n - (box.size - 2) * box.largest)"
    return f"{num + den} * least({other(GROUPS, 'n - place')}, {common}) >= {num} * (n + {size})"


def _verified(pairs: DataFrame, places: DataFrame, rows: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """Those of the pairs ``(a, b)`` that are similar, by their real shingles.

    ``places`` names a document ``id`` for every ``node``, so only texts that
    are in a pair are read again.
    """
    num, den = share

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            owner, h = shingle_sets(b.column("text"), size)
            parts = np.split(h, np.cumsum(np.bincount(owner, minlength=b.num_rows))[:-1])
            yield pa.RecordBatch.from_arrays([b.column("node"), pa.array([p.tobytes() for p in parts], pa.binary())], ["node", "hashes"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_py(), _U), np.frombuffer(y.as_py(), _U)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                ok.append(den * common >= num * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(places, "node").selectExpr("node", "id as wanted")
    # Texts are joined by merging at every size: the pairs grow with them.
    sets = written(rows.join(wanted.hint("merge"), F.expr("id <=> wanted")).select("node", "text").mapInArrow(full, "node bigint, hashes binary"), "jaccard-shingles")
    a, b = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b")
    return written(joined.mapInArrow(similar, "a bigint, b bigint"), "jaccard-links")


def similar_sets(documents: DataFrame, id_column: str, text_column: str, size: int, share: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Documents with their sets, and the links between similar sets.

    The first table has a row for every document: ``id, n, node``.  The second
    has pairs ``a, b`` of nodes whose Jaccard similarity is at least
    ``share[0] / share[1]``; they connect all similar documents, though not
    every similar pair within a group is listed.
    """
    num, den = share
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = written(points(rows, size, share), "jaccard-points")
    # Written, here and below, so that Spark can split a set that very many documents have.
    first = written(found.where("node is not null").groupBy("node").agg(F.min("id").alias("first")), "jaccard-first")
    own = found.join(first, "node").where("id <=> first")
    distinct = written(own.select("node", "id", "n", "groups").dropDuplicates(["node"]), "jaccard-sets")

    # The tree's nodes: sets that share one of their rarest shingles.  Of two
    # similar sets, the smaller has a common one among its first few.
    held = own.select("node", "n", F.posexplode("keys").alias("place", "key")).withColumn("early", F.expr(f"{num + den} * (n - place) >= {2 * num} * n"))
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.expr("min(if(early, n, null)) as least")).where("size > 1 and least is not null")
    held = held.join(shared.drop("size"), "key").where("early or n > least").select("key", "node", "n", "place")
    held = written(held, "jaccard-postings").join(distinct.select("node", "groups"), "node")
    held = written(held.join(_boxes(held), "key").where(_within_reach(share)).drop("box"), "jaccard-nodes")

    # What two sets may share at most decides whether the pair is worth verifying: the smaller counts of
    # their points, and the shingles from the first common one on.
    could = lambda a, b: f"{num + den} * least({a}.n - {a}.place, {b}.n - {b}.place, {_shared(a + '.groups', b + '.groups')}) >= {num} * ({a}.n + {b}.n)"

    # The set with the fewest shingles before the common one is closest to what all share.
    leader = held.groupBy("key").agg(F.expr("min(struct(place, node, n, groups)) as leader"))
    pairs = held.alias("x").join(leader, "key").where(f"x.node <> leader.node and {could('x', 'leader')}")
    likely = written(pairs.selectExpr("least(x.node, leader.node) as a", "greatest(x.node, leader.node) as b").distinct(), "jaccard-pairs")
    links = _verified(likely, distinct.select("node", "id"), rows, size, share)

    # What shares a node but no component yet is compared pair by pair.
    roots = components(links)
    placed = held.join(roots, "node", "left").withColumn("root", F.expr("coalesce(root, node)"))
    open_keys = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("key")
    placed = placed.join(open_keys, "key").withColumn("before", F.expr("lag(key) over (partition by node order by key)"))
    placed = written(placed, "jaccard-open")
    x, y = placed.alias("x"), placed.alias("y")
    # Two sets that also share the key before this one have met there.
    news = "coalesce(x.before <> y.before, true)"
    rest = x.join(y, F.expr(f"x.key = y.key and x.node < y.node and x.root <> y.root and {news} and {could('x', 'y')}"))
    rest = rest.selectExpr("x.node as a", "y.node as b").distinct().join(likely, ["a", "b"], "left_anti")
    more = _verified(written(rest, "jaccard-pairs"), distinct.select("node", "id"), rows, size, share)
    return found.select("id", "n", "node"), links.union(more)


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``(id_column, n_shingles, component_id)`` of every document.

    ``component_id`` is the smallest id that can be reached over similar
    documents.  Null and empty texts have no shingles and stand alone, as do
    documents without an id and no similar one.  Repeated rows are in one
    group.  Other columns are not read.
    """
    found, links = similar_sets(documents, id_column, text_column, size, share)
    placed = found.join(components(links), "node", "left").withColumn("root", F.expr("coalesce(root, node)"))
    least = written(placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least")), "jaccard-least")
    joined = placed.join(least, "root", "left")
    return joined.selectExpr(f"id as `{id_column}`", "n as n_shingles", "coalesce(least, id) as component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(table(spark, folder, "documents"), size=3, share=(9, 10))

"""Manifest of a dataset as hash trees, with a proof for every row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a tree above them.  The trees are evaluated in the order of their nodes'
labels, as time-forward processing does: a node sends its digest to its parent
through a priority queue, and finds the digests of its own children at the
front of the queue when its turn comes.  A second sweep runs through the labels
backwards and sends every node the rest of its proof, from its parent on.

The queue reaches beyond one task.  A task takes a block of neighbouring nodes
and works through some levels above them; what is due later goes to a table,
from which the next round takes it.  So a task's memory is bounded, a group of
any size is spread over all tasks, and a billion rows need three rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from codeplume.llm.storage import table, written

# Levels of a tree that one round climbs; a task holds 2**LEVELS leaves at a time.
LEVELS = 10

PROOF = "proof array<string>, subroot string, root string"


def digest(*parts: str) -> str:
    """SHA-256 of the parts' concatenation, in hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in front, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(leaves: Sequence[str], levels: int) -> dict[tuple[int, int], str]:
    """Digests of all nodes over some leaves, by ``(level, place)``.

    A node's label is the number of leaves up to its right edge, then its
    level, so children always come before their parent.
    """
    n = len(leaves)
    queue = [(i + 1, 0, i, leaf) for i, leaf in enumerate(leaves)]
    nodes = {}
    while queue:
        end, level, _, first = heappop(queue)
        children = [first]
        while queue and queue[0][:2] == (end, level):
            children.append(heappop(queue)[3])
        place = (end - 1) >> level
        nodes[level, place] = own = digest(*children) if level else first
        if level < levels:
            heappush(queue, (min(((place >> 1) + 1) << (level + 1), n), level + 1, place, own))
    return nodes


def descend(nodes: dict[tuple[int, int], str], n: int, levels: int, above: Sequence[str]) -> list[list[str]]:
    """Proof of each of ``n`` leaves: what stands beside its path, level by level, then ``above``.

    A step is ``<`` or ``>`` and the digest to the left or right, or empty for a
    node without a neighbour.
    """
    proofs: list[list[str]] = [[]] * n
    queue = [(-n, -levels, list(above))]
    while queue:
        end, level, proof = heappop(queue)
        end, level = -end, -level
        place = (end - 1) >> level
        if not level:
            proofs[place] = proof
            continue
        left, right = nodes[level - 1, 2 * place], nodes.get((level - 1, 2 * place + 1))
        heappush(queue, (-min((2 * place + 1) << (level - 1), n), 1 - level, [">" + right if right else "", *proof]))
        if right:
            heappush(queue, (-end, 1 - level, ["<" + left, *proof]))
    return proofs


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        leaf = digest(step[1:], leaf) if step[:1] == "<" else digest(leaf, step[1:])
    return leaf


@F.pandas_udf(StringType())
def folded(leaf: pd.Series, proof: pd.Series) -> pd.Series:
    """``fold`` of two columns."""
    return pd.Series([fold(x, p) for x, p in zip(leaf, proof)], dtype=object)


def placed(rows: DataFrame) -> DataFrame:
    """Rows ``(tree, position, digest, row)`` with their ``place`` in the order of their tree, and the tree's ``size``.

    Rows are dealt by ranges of the order, so one large tree is spread like many
    small ones; each range then only needs the number of rows before it.
    """
    rows = written(rows.withColumn("tie", F.monotonically_increasing_id()), "manifest-rows")
    order = ["tree", "position", "digest", "tie"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = written(ranged.select("tree", "digest", "row", F.monotonically_increasing_id().alias("at")), "manifest-order")
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    counts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("tree").alias("of"), F.col("part").alias("of_part"), "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("size")
    )
    joined = ranged.join(counts, F.expr("tree <=> of and part = of_part"))
    return joined.selectExpr("tree", "at - first + before as place", "size", "digest", "row")


def _height(size: int, most: int) -> int:
    """Levels that a round climbs in a tree which still has ``size`` nodes."""
    return min(most, (size - 1).bit_length())


def _blocks(size: int, levels: int) -> int:
    return -(-size // (1 << levels))


def risen(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Nodes at the bottom of every round, and the ``(tree, digest)`` of each tree's root.

    ``leaves`` has ``tree, place, size, digest``, and more columns in its own rows.
    """
    kind = leaves.schema["tree"].dataType.simpleString()

    def top(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        size = group.column("size")[0].as_py()
        height = _height(size, levels)
        own = climb(group.column("digest").to_pylist(), height)[height, 0]
        columns = [group.column("tree").slice(0, 1), pa.array([key[1].as_py()]), pa.array([_blocks(size, levels)]), pa.array([own])]
        return pa.table(columns, ["tree", "place", "size", "digest"])

    rounds = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        nodes = rounds[-1].select("tree", "place", "size", "digest", F.shiftright("place", levels).alias("block"))
        nodes = written(nodes.groupBy("tree", "block").applyInArrow(top, f"tree {kind}, place bigint, size bigint, digest string"), "manifest-nodes")
        largest = _blocks(largest, levels)
        if largest <= 1:
            return rounds, nodes
        rounds.append(nodes)


def _spread(kept: str, levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function that gives a block's nodes their proofs, from the proof of the node above the block."""

    def spread(group: pa.Table, parent: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        leaves, height = group.column("digest").to_pylist(), _height(group.column("size")[0].as_py(), levels)
        proofs = descend(climb(leaves, height), len(leaves), height, parent.column("proof")[0].as_py())
        same = [pa.array([parent.column(c)[0].as_py()] * len(leaves), pa.string()) for c in ("subroot", "root")]
        columns = [group.column("tree"), group.column(kept), group.column("digest"), pa.array(proofs, pa.list_(pa.string())), *same]
        return pa.table(columns, ["tree", kept, "digest", "proof", "subroot", "root"])

    return spread


def delivered(rounds: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """``(row, digest, proof, subroot, root)`` of every leaf.

    ``roots`` has ``tree, place`` (0) and the columns of ``PROOF``: what is above each tree's root.
    """
    above = roots
    for i, nodes in reversed(list(enumerate(rounds))):
        kept = "place" if i else "row"
        nodes = nodes.withColumn("block", F.shiftright("place", levels))
        types = {f.name: f.dataType.simpleString() for f in nodes.schema}
        schema = f"tree {types['tree']}, {kept} {types[kept]}, digest string, {PROOF}"
        above = nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(_spread(kept, levels), schema)
        above = written(above, "manifest-proofs") if i else above
    return above.select("row", "digest", "proof", "subroot", "root")


def manifest(rows: DataFrame, leaf_column: str, group_column: str, order_column: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with the columns ``subroot, root`` and ``proof``.

    ``leaf_column`` holds each row's digest.  Within a group, leaves stand in the
    order of ``order_column``, nulls first, and equal ones in that of their
    digests.  Two neighbours form a node, a last one alone its own; the root of
    a group of one row is its leaf.  The groups' roots, in the order of the
    groups (null first, text by its bytes), form the tree above.  All other
    columns are kept; an empty table stays empty.  A round climbs ``levels`` levels.
    """
    leaves = rows.select(F.col(group_column).alias("tree"), F.col(order_column).alias("position"), F.col(leaf_column).alias("digest"), F.struct("*").alias("row"))
    rounds, subroots = risen(written(placed(leaves), "manifest-leaves"), levels)
    groups = subroots.selectExpr("0 as tree", "tree as position", "digest", "struct(tree) as row")
    group_rounds, root = risen(written(placed(groups), "manifest-leaves"), levels)
    top = root.selectExpr("tree", "0L as place", "cast(array() as array<string>) as proof", "cast(null as string) as subroot", "digest as root")
    tops = delivered(group_rounds, top, levels).selectExpr("row.tree as tree", "0L as place", "proof", "digest as subroot", "root")
    return delivered(rounds, written(tops, "manifest-proofs"), levels).select("row.*", "subroot", "root", "proof")


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document, and whether it still holds after one document in seven was changed.

    The changed documents have one more in ``n_chars``.
    """
    leaf = lambda n: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text"))
    changed = F.expr("if(crc32(cast(cast(doc_id as string) as binary)) % 7 = 0, n_chars + 1, n_chars)")
    documents = table(spark, folder, "documents").select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), leaf(changed).alias("now"))
    proven = manifest(documents, "leaf", "lang", "doc_id").withColumn("folded_root", folded("now", "proof"))
    siblings = "sha2(replace(replace(array_join(proof, ''), '<', ''), '>', ''), 256) as proof_sha256"
    return proven.selectExpr("doc_id", "leaf", "subroot", "root", siblings, "folded_root", "folded_root = root as verified")

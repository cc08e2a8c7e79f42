"""Packing of tokenised documents into training sequences of several permitted lengths.

Best fit, longest piece first: a piece goes into the open sequence with the
least room that still holds it.  Where none does, a new sequence is opened.  For
every permitted length it is tried how well the pieces still to be placed would
fill it, and the length with the least cost per token wins.  A sequence costs a
fixed overhead, its length, and attention, which grows with the length's square:
short sequences are cheap to train on, long ones leave less padding.  At the end
every sequence shrinks to the shortest permitted length that holds its contents.

Each task packs its own rows, in blocks of bounded size, so nothing is
shuffled and no group of documents meets in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.storage import table
from codeplume.llm.token_counts import count_tokens

# Permitted sequence lengths in tokens, the fixed cost of one sequence in
# tokens, the length at which attention costs as much as all the rest of a model
# (six times its width), and the pieces packed together.
LENGTHS = (512, 1024, 2048, 4096)
OVERHEAD = 64
ATTENTION = 16_384
BLOCK = 50_000


def cost(length: int, overhead: int = OVERHEAD) -> float:
    """Cost of training on one sequence, in tokens of a very short one."""
    return overhead + length + length * length / ATTENTION


def filled(capacity: int, waiting: int, counts: list[int]) -> int:
    """Tokens that a sequence would hold if the largest waiting piece that fits went in, again and again.

    Bit ``n`` of ``waiting`` is set while pieces of ``n`` tokens wait, ``counts[n]`` of them.
    """
    room = most = capacity
    while fitting := waiting & ((2 << min(room, most)) - 1):
        size = fitting.bit_length() - 1
        room -= size * min(counts[size], room // size)
        most = size - 1
    return capacity - room


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS, overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number of every piece, and the final length of every sequence.

    ``sizes`` are between 1 and the largest permitted length.
    """
    lengths = sorted(lengths)
    bins = np.zeros(len(sizes), np.int64)
    capacity: list[int] = []
    room: list[int] = []
    open_by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a sequence with room r is open
    counts = np.bincount(sizes, minlength=lengths[-1] + 1).tolist()
    waiting = sum(1 << n for n, count in enumerate(counts) if count)
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            r = size + (fitting & -fitting).bit_length() - 1
            b = open_by_room[r].pop()
            if not open_by_room[r]:
                rooms ^= 1 << r
        else:
            r = min((c for c in lengths if c >= size), key=lambda c: (cost(c, overhead) / filled(c, waiting, counts), c))
            b = len(room)
            capacity.append(r)
            room.append(r)
        room[b] = r - size
        bins[i] = b
        counts[size] -= 1
        if not counts[size]:
            waiting ^= 1 << size
        if room[b]:
            open_by_room[room[b]].append(b)
            rooms |= 1 << room[b]
    used = np.array(capacity, np.int64) - np.array(room, np.int64)
    return bins, np.array(lengths, np.int64)[np.searchsorted(lengths, used)]


def pack_documents(
    lengths: DataFrame,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    permitted: Sequence[int] = LENGTHS,
    overhead: int = OVERHEAD,
) -> DataFrame:
    """Placement of every document: ``id_column, start, n_tokens, sequence, position, sequence_length``.

    A document longer than the largest permitted length is cut into pieces of
    that length and a rest, one row each (``start`` is the piece's first token
    in the document, ``position`` its first token in the sequence).  Documents
    without tokens, or of unknown length, give one row without a sequence.
    Repeated rows are placed each.  Other columns are not read.
    """
    largest = max(permitted)
    rows = lengths.select(F.col(id_column).alias("id"), F.col(length_column).cast("bigint").alias("n"))
    pieces = rows.selectExpr(
        "id", "greatest(coalesce(n, 0), 0) AS n", f"explode(sequence(0L, greatest(coalesce(n, 0) - 1, 0) div {largest})) AS k"
    ).selectExpr("id", f"k * {largest} AS start", f"least(n - k * {largest}, {largest}) AS n_tokens")

    def place(frame: pd.DataFrame, prefix: str) -> pd.DataFrame:
        frame = frame.reset_index(drop=True)
        frame["sequence"], frame["position"], frame["sequence_length"] = None, None, None
        full = frame.index[frame.n_tokens > 0]
        if len(full):
            sizes = frame.n_tokens.to_numpy()[full]
            bins, size = pack(sizes, permitted, overhead)
            placed = pd.DataFrame({"bin": bins, "n": sizes}, index=full)
            frame.loc[full, "sequence"] = [f"{prefix}-{b}" for b in bins]
            frame.loc[full, "position"] = placed.groupby("bin").n.cumsum() - placed.n
            frame.loc[full, "sequence_length"] = size[bins]
        return frame.astype({"position": "Int64", "sequence_length": "Int64"})

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, held, n, block = TaskContext.get().partitionId(), [], 0, 0
        for frame in frames:
            held.append(frame)
            n += len(frame)
            if n >= BLOCK:
                yield place(pd.concat(held), f"{task}-{block}")
                held, n, block = [], 0, block + 1
        if n:
            yield place(pd.concat(held), f"{task}-{block}")

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start bigint, n_tokens bigint, sequence string, position bigint, sequence_length bigint"
    return pieces.mapInPandas(blocks, schema).withColumnRenamed("id", id_column)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences for all documents, by token count."""
    return pack_documents(count_tokens(table(spark, folder, "documents")))

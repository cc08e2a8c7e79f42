"""Whitening of embeddings: decorrelated components of unit variance.

Two passes over the vectors gather their exact sums and then their centred
scatter, a matrix as large as the square of the dimension.  That matrix is
factored by Cholesky's method with pivoting, and Jacobi rotations from one side
make the columns of the triangular factor orthogonal.  Their squared lengths are
the eigenvalues of the scatter, and the columns at unit length its eigenvectors;
small eigenvalues keep their precision, as the scatter itself is never rotated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.storage import table

# Vectors handled at a time within a task.
ROWS = 4096


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == a``, for a symmetric matrix without negative eigenvalues.

    ``L`` is triangular once its rows are put in the order of the pivots, and has
    as many columns as ``a`` has rank.
    """
    n = len(a)
    left, columns = np.array(a, float), []
    least = n * np.finfo(float).eps * left.diagonal().max(initial=0)
    for _ in range(n):
        p = int(np.argmax(left.diagonal()))
        if left[p, p] <= least:
            break
        column = left[:, p] / np.sqrt(left[p, p])
        left -= np.outer(column, column)
        left[p, :] = left[:, p] = 0
        columns.append(column)
    return np.column_stack(columns) if columns else np.zeros((n, 0))


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated until they are orthogonal, longest first."""
    a = np.array(factor, float)
    n = a.shape[1] + a.shape[1] % 2
    a = np.pad(a, ((0, 0), (0, n - a.shape[1])))
    # Every sweep pairs each two columns once, as in a round-robin tournament.
    seats = np.arange(n)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(n - 1):
            p, q = seats[: n // 2], seats[: n // 2 - 1 : -1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > np.finfo(float).eps * size
            worst = max(worst, float((np.abs(xy[turn]) / size[turn]).max(initial=0)))
            zeta = (yy - xx) / np.where(turn, 2 * xy, 1)
            t = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.sqrt(1 + zeta * zeta)), 0)
            c = 1 / np.sqrt(1 + t * t)
            a[:, p], a[:, q] = c * (x - t * y), c * (y + t * x)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15 * max(n, 1):
            break
    a = a[:, np.argsort(-(a * a).sum(0), kind="stable")]
    return a[:, : factor.shape[1]]


class Whitening(NamedTuple):
    """``n`` vectors with exact ``sums``; their components (columns), eigenvalues and total variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - mean``; the whole part is taken off first, so nothing is lost to a large mean."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums over the dimensions of ``(n * x - sum)**2``."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        off = x - whole
        most = self.n * (int(np.abs(off).max(initial=0)) + 1)
        if most * most * max(1, x.shape[1]) >= 1 << 63:
            off, rest = off.astype(object), rest.astype(object)
        off = self.n * off - rest
        return [int(v) for v in (off * off).sum(axis=1)]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors, some rows at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            b = batch.slice(i, ROWS)
            yield b.column("id"), b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of ``part``, an array of bounded size, added up by Spark."""
    number = {"bigint": np.int64, "double": np.float64}[kind]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            total = part(x).ravel() + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(number)])], ["cells"])

    cells = vectors.mapInArrow(add, f"cells array<{kind}>").select(F.posexplode("cells").alias("cell", "value"))
    exact = "decimal(38, 0)" if kind == "bigint" else kind
    sums = cells.groupBy("cell").agg(F.sum(F.col("value").cast(exact)).alias("value")).toArrow().sort_by("cell")
    return np.array(sums["value"].to_pylist(), object if kind == "bigint" else float)


def fit(vectors: DataFrame, most: int | None = None) -> Whitening | None:
    """Components of ``vectors`` (``id, x array<bigint>``, all of one length), ``most`` at most; ``None`` without vectors.

    Directions without variance are no components.
    """
    lengths = vectors.groupBy(F.size("x").alias("length")).count().limit(2).collect()
    if len(lengths) > 1:
        raise ValueError("vectors have different lengths")
    if not lengths:
        return None
    n = lengths[0]["count"]
    sums = [int(s) for s in _summed(vectors, lambda x: x.sum(axis=0), "bigint")]
    plain = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)

    def scatter(x: np.ndarray) -> np.ndarray:
        z = plain.centred(x)
        return z.T @ z

    covariance = _summed(vectors, scatter, "double").reshape(len(sums), len(sums)) / n
    rotated = one_sided_jacobi(pivoted_cholesky(covariance))[:, :most]
    lengths = np.sqrt((rotated * rotated).sum(axis=0))
    return Whitening(n, sums, rotated / lengths, lengths**2, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, as measured on all of them."""
    k = len(model.eigenvalues)
    if not k:
        return 0.0

    def scatter(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)
        return w.T @ w

    covariance = _summed(vectors, scatter, "double").reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(id, deviation, whitened)`` of every vector.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the number of vectors; ``whitened`` has a value for each component.
    """

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches):
            exact = pa.array([Decimal(d) for d in model.deviations(x)], pa.decimal128(38, 0))
            w = model.whitened(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(w) + 1, dtype=np.int32) * w.shape[1]), pa.array(w.ravel()))
            yield pa.RecordBatch.from_arrays([ids, exact, lists], ["id", "deviation", "whitened"])

    return vectors.mapInArrow(turn, f"id {vectors.schema['id'].dataType.simpleString()}, deviation decimal(38, 0), whitened array<double>")


def fixed_point(embeddings: DataFrame, id_column: str, vector_column: str, scale: int, offset: int) -> DataFrame:
    """``(id, x)`` with entries ``floor(scale * c) + offset``.

    Vectors that are null or empty, or hold null or non-finite entries, are left out; repeated rows stay.
    """
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    sound = "size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and abs(c) < double('Infinity'))"
    return rows.where(sound).selectExpr("id", f"transform(v, c -> floor({int(scale)} * c) + {int(offset)}L) as x")


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one per row."""
    vectors = fixed_point(table(spark, folder, "embeddings"), "vec_id", "embedding", 64, 1_000_000)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit(vectors, 32)
    if model is None:
        return spark.createDataFrame([], schema)
    shares = ", ".join(f"double('{e / model.variance!r}')" for e in model.eigenvalues.tolist())
    rows = whiten(vectors, model).select("id", F.col("deviation").cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.selectExpr(
        "id as vec_id",
        "place + 1 as component",
        f"{model.n}L as n",
        "deviation",
        "whitened",
        f"array({shares})[place] as explained" if shares else "double(null) as explained",
        f"double('{identity_error(vectors, model)!r}') as identity_error",
    )

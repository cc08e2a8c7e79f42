"""Exact search for the highest inner products.

Vectors are grouped into buckets of similar length.  For a query and a bucket,
the query's k-th best score so far and the bucket's largest length give the
least cosine that could still matter.  Where that exceeds 1 the bucket is left
out.  Where it is high, a vector must also agree with the query in the query's
largest coordinate, which leaves few vectors (coordinate pruning); where it is
low, only vectors long enough by themselves are kept (length pruning).  What is
left is verified by its full product.

Queries are taken in blocks of bounded size.  Each block is broadcast and every
task scores its share of the vectors against it, keeping k rows per query.  The
best of all tasks are written before the next block starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeplume.llm.storage import table, written, written_in_turn

# Queries broadcast together, and vectors in a bucket.
QUERY_BLOCK = 8192
BUCKET = 2048
# Least cosine from which coordinates prune better than lengths.
COORDINATE_COSINE = 0.8


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of every row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_bucket(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, found: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update each query's best ``(scores, found)`` with one bucket of vectors.

    All values are whole numbers held as doubles, so products are exact below
    2**53.  Pruning keeps every vector that could tie with the k-th best.
    """
    k = scores.shape[1]
    lengths, norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    longest, worst = lengths.max(initial=0), scores[:, -1]
    slack = 1 + 1e-9
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(worst == -np.inf, -np.inf, worst / (norms * longest * slack))
        cosine = np.where(np.isnan(cosine), -np.inf, cosine)
    high = (cosine >= COORDINATE_COSINE) & (cosine <= 1)
    low = np.flatnonzero(cosine < COORDINATE_COSINE)
    for i in range(0, len(low), 256):
        rows = low[i : i + 256]
        # Length pruning: |v| must reach worst / |q| for at least one of the queries.
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.nanmin(np.where((worst[rows] > 0) & (norms[rows] > 0), worst[rows] / norms[rows], 0)) / slack
        kept = np.flatnonzero(lengths >= least)
        if not len(kept):
            continue
        s = queries[rows] @ vectors[kept].T
        s[query_ids[rows][:, None] == ids[kept][None, :]] = -np.inf
        # Of ties at the k-th place all stay until the ids decide.
        if len(kept) > k:
            cut = np.partition(s, len(kept) - k, axis=1)[:, len(kept) - k]
            cut = np.maximum(cut, worst[rows])
        else:
            cut = worst[rows]
        at, col = np.nonzero((s >= cut[:, None]) & (s > -np.inf))
        _merge(scores, found, rows[at], s[at, col], ids[kept[col]])
    for r in np.flatnonzero(high):
        # Coordinate pruning: the unit vectors' largest coordinate can differ by what the cosine leaves.
        f = int(np.argmax(np.abs(queries[r])))
        q, c = queries[r, f] / norms[r], cosine[r]
        spread = np.sqrt(max(0.0, (1 - c * c) * (1 - q * q))) + 1e-9
        kept = np.flatnonzero(vectors[:, f] * np.sign(q) >= (c * abs(q) - spread) * lengths)
        kept = kept[ids[kept] != query_ids[r]]
        s = vectors[kept] @ queries[r]
        kept, s = kept[s >= worst[r]], s[s >= worst[r]]
        _merge(scores, found, np.full(len(kept), r), s, ids[kept])
    return scores, found


def _merge(scores: np.ndarray, found: np.ndarray, rows: np.ndarray, s: np.ndarray, ids: np.ndarray) -> None:
    """Put candidates ``(row, score, id)`` into the rows' best lists."""
    k = scores.shape[1]
    order = np.lexsort((ids, -s, rows))
    rows, s, ids = rows[order], s[order], ids[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    rows, s, ids, place = (x[place < k] for x in (rows, s, ids, place))
    touched = np.unique(rows)
    at = np.searchsorted(touched, rows)
    more, names = np.full((len(touched), k), -np.inf), np.full((len(touched), k), np.iinfo(np.int64).max)
    more[at, place], names[at, place] = s, ids
    scores[touched], found[touched] = _best(np.hstack([scores[touched], more]), np.hstack([found[touched], names]), k)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, vec_id, score``.

    Both tables have ``id bigint`` and ``vector array<bigint>`` without nulls,
    all of one dimension.  A query's own id is no candidate.  Ties go to the
    smaller id.  Fewer candidates give fewer rows; no candidates give none.
    Queries that share an id count as one, with the smallest of their vectors;
    repeated candidates are listed each.
    """
    spark = vectors.sparkSession
    queries = written(queries.groupBy("id").agg(F.min("vector").alias("vector")), "search-queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best_of(block: int) -> DataFrame:
        own = queries.where(F.expr(f"pmod(xxhash64(id), {blocks}) = {block}")).toPandas()
        shared = spark.sparkContext.broadcast((own.id.to_numpy(np.int64), _matrix(own.vector)))

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, q = shared.value
            if not len(names):
                return
            best, found = np.full((len(names), k), -np.inf), np.full((len(names), k), np.iinfo(np.int64).max)
            for frame in frames:
                ids, v = frame.id.to_numpy(np.int64), _matrix(frame.vector)
                order = np.argsort(-np.einsum("ij,ij->i", v, v), kind="stable")
                for i in range(0, len(order), BUCKET):
                    at = order[i : i + BUCKET]
                    search_bucket(q, names, v[at], ids[at], best, found)
            row, place = np.nonzero(best > -np.inf)
            yield pd.DataFrame({"query_id": names[row], "vec_id": found[row, place], "score": best[row, place].astype(np.int64)})

        found = vectors.select("id", "vector").mapInPandas(score, "query_id bigint, vec_id bigint, score bigint")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {int(k)}")
        return ranked.select("query_id", "rank", "vec_id", "score")

    return written_in_turn((best_of(block) for block in range(blocks)), "search-results")


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``; rows with null or non-finite values are dropped."""
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    sound = "id is not null and v is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    return rows.where(sound).selectExpr("id", f"transform(v, x -> floor({int(scale)} * x)) as vector")


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest vectors by inner product for every fiftieth embedding."""
    vectors = whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    return top_products(vectors.where("id % 50 = 0"), vectors, 5)

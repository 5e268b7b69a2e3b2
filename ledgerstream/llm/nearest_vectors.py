"""Exact search for the vectors of largest inner product.

Distances from every vector to a set of pivots are computed once.  For a query
q, a vector x and any pivot p the triangle inequality gives |q - x| >= | |q - p| -
|x - p| |, and with it an upper bound on the inner product, since

    2 <q, x> = |q|^2 + |x|^2 - |q - x|^2.

The best pivot counts for each pair.  Vectors are evaluated in order of their bounds
until the next bound is below the k-th best score, which ends the search exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.session import stored


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) for every component; null for a vector that is null or
    has a null or non-finite component."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of equal length as a matrix of float64; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = max(int(lengths.max(initial=0)), width or 0)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _fit_width(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances, a row per row and a column per pivot."""
    width = max(rows.shape[1], pivots.shape[1])
    rows, pivots = _fit_width(rows, width), _fit_width(pivots, width)
    squares = (rows ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _spread_out(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows, each the farthest from those before it."""
    chosen, nearest = [], np.full(len(rows), np.inf)
    while len(rows) and len(chosen) < n and nearest.max() > 0:
        chosen.append(rows[int(nearest.argmax())])
        nearest = np.minimum(nearest, _distances(rows, chosen[-1][None])[:, 0])
    return np.array(chosen).reshape(len(chosen), rows.shape[1])


class _Best:
    """The k best (score, id) of every query so far, each id once."""

    def __init__(self, n: int, k: int):
        self.k, self.found = k, [(np.zeros(0), np.zeros(0, np.int64))] * n

    def least(self, query: int) -> float:
        scores = self.found[query][0]
        return scores[-1] if len(scores) == self.k else -np.inf

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.found[query][0], scores])
        ids = np.concatenate([self.found[query][1], ids])
        order = np.lexsort((ids, -scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:self.k]]  # an id counts once
        self.found[query] = scores[order], ids[order]


def _search(table: DataFrame, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> DataFrame:
    """The k best rows of each partition for every query of one block."""
    shared = table.sparkSession.sparkContext.broadcast(
        (ids, queries, _distances(queries, pivots), (queries ** 2).sum(1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors, to_pivots, norms = shared.value
        best = _Best(len(own), k)
        for batch in batches:
            there = batch.column(0).to_numpy()
            rows = _matrix(batch.column(1), vectors.shape[1])
            wide = _fit_width(vectors, rows.shape[1])
            row_norms, row_pivots = (rows ** 2).sum(1), _matrix(batch.column(2))
            for q in range(len(own)):
                apart = np.abs(row_pivots - to_pivots[q]).max(axis=1, initial=0)
                bound = (norms[q] + row_norms - apart ** 2) / 2
                bound += 1e-9 * (norms[q] + row_norms) + 1e-6  # more than rounding can take away
                open_ = np.flatnonzero((bound >= best.least(q)) & (there != own[q]))
                open_ = open_[np.argsort(-bound[open_])]
                at, step = 0, 8 * k
                while at < len(open_) and bound[open_[at]] >= best.least(q):
                    part = open_[at:at + step]
                    best.add(q, rows[part] @ wide[q], there[part])
                    at, step = at + step, 2 * step
        out = [(int(own[q]), int(i), int(s)) for q, (scores, found) in enumerate(best.found)
               for s, i in zip(scores, found)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                             names=["query_id", "vec_id", "score"])

    found = stored(table.mapInArrow(search, "query_id long, vec_id long, score long"), "nearest-of-block")
    shared.destroy()
    return found


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                           vector: str = "embedding", scale: int = 1024, n_pivots: int = 32,
                           block: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best other ids.

    Scores are inner products of the vectors as whole numbers of 1/``scale``,
    exact while they stay below 2^53; ties go to the smaller id.  Vectors that
    are null or hold null or non-finite components take no part.  Shorter
    vectors count as filled up with zeros.  Repeated rows count once; if rows of
    one id differ, a query takes the least vector and a result the best score.

    Queries are taken in blocks of about ``block``, which bounds what the driver
    and every task hold; each block is one pass over the stored vectors, whose result
    is stored before the next block is fetched.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(key).cast("long").alias("id"), whole_numbers(F.col(f"`{vector}`"), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")).where("id is not null and vector is not null")
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(2000).select("vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _spread_out(_matrix(sample["vector"].combine_chunks()), n_pivots)

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(_matrix(batch.column(1), pivots.shape[1]), pivots)
            offsets = np.arange(len(apart) + 1, dtype=np.int32) * len(pivots)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(apart.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), lists, batch.column(2)],
                names=["id", "vector", "to_pivots", "is_query"])

    table = stored(usable.mapInArrow(
        with_distances, "id long, vector array<long>, to_pivots array<double>, is_query boolean"), "pivot-table")
    queries = table.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    n_blocks = -(-queries.count() // block)
    found = None
    for number in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).toArrow()
        if not rows.num_rows:
            continue
        part = _search(table.select("id", "vector", "to_pivots"), rows["id"].to_numpy(),
                       _matrix(rows["vector"].combine_chunks()), pivots, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Nearest vectors by inner product, found by counting collisions in sorted projections.

Every vector is projected on a few random directions, and the projections of a
block of vectors are sorted one by one. A query opens a window around its own
projection in each of them. A vector inside many windows is a candidate and its
inner product is computed. The windows widen until they are so wide that a
vector as near as the last one of the answer would have been met.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIRECTIONS = 32
#: Half a window in distances of the k-th neighbour: a vector that near lies in it with a chance of 0.68.
REACH = 1.0
#: Windows that must hold a candidate. Nine in ten vectors as far as the k-th neighbour do, nearer ones more often.
COLLISIONS = 19
WIDENING = 1.5
BLOCK_ROWS, QUERY_ROWS = 50_000, 500


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


class SortedProjections:
    """The sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rounded = self.vectors.astype(np.float32)
        self.squares = (self.vectors**2).sum(1)
        self.top = self.squares.max()
        random = np.random.Generator(np.random.PCG64(7))
        self.directions = random.standard_normal((vectors.shape[1] + 1, DIRECTIONS))
        # One more component makes all vectors equally long, so that the nearest has the largest inner product.
        longer = np.column_stack([self.vectors, np.sqrt(np.maximum(self.top - self.squares, 0))])
        projected = longer @ self.directions
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.sort(projected, axis=0).T.copy()
        self.width = 0.5 * projected.std()

    def nearest(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors but the query's own, ties to the smaller id."""
        at, square, width = query @ self.directions[:-1], (query**2).sum(), self.width
        while True:
            ranges = [np.searchsorted(s, (a - width, a + width)) for s, a in zip(self.sorted, at, strict=True)]
            inside = np.concatenate([o[low:high] for o, (low, high) in zip(self.order, ranges, strict=True)])
            whole = len(inside) == self.order.size
            found = np.flatnonzero(np.bincount(inside, minlength=len(self.ids)) >= COLLISIONS)
            found = found[self.ids[found] != own_id]
            if len(found) >= k or whole:
                if len(found) > k:  # single precision sorts out what is clearly behind
                    rough = self.rounded[found] @ query.astype(np.float32)
                    found = found[rough >= np.partition(rough, -k)[-k] - 1e-4 * np.sqrt(square * self.top)]
                scores = (self.vectors[found] * query).sum(1)
                best = np.argsort(-scores, kind="stable")[:k]
                farthest = np.sqrt(max(0.0, square + self.top - 2 * scores[best[-1]])) if len(best) else 0
                if whole or width >= REACH * farthest:
                    self.width = 1.05 * REACH * farthest  # a good start for the next query
                    return self.ids[found[best]], scores[best]
                width = min(max(width * WIDENING, 1e-12), 1.01 * REACH * farthest)
            else:
                width = max(width * WIDENING, 1e-12)


def _search(k: int):
    def of(queries: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(block):
            index = SortedProjections(block.column("vec_id").to_numpy(), _matrix(block.column("embedding")))
            for own_id, query in zip(queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding")), strict=True):
                ids, scores = index.nearest(own_id, query, k)
                found.append((np.full(len(ids), own_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0)] * 3
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({n: pa.array(c.astype(t.to_pandas_dtype()), t) for (n, t), c in zip(types.items(), columns, strict=True)})

    return of


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Left out are null ids and vectors, empty and zero vectors, and those with a
    component that is null or not finite. Of rows that repeat a vec_id the
    vector that sorts first counts.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null").where(~bad & some)
    return usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query vector, its own row left out.

    ``is_query`` is an SQL condition on ``vec_id``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, in double precision; ties go to
    the smaller vec_id. Vectors are compared with those of the same length. See
    ``usable_vectors`` for rows that take no part. Blocks of queries meet blocks
    of vectors, both of a fixed size.
    """
    usable = usable_vectors(vectors).withColumn("n", F.size("embedding"))
    queries = usable.where(is_query)
    blocks, groups = 1 + usable.count() // BLOCK_ROWS, 1 + queries.count() // QUERY_ROWS
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("part", place(groups)).withColumn("block", every(blocks)).groupBy("n", "block", "part")
    right = usable.withColumn("block", place(blocks)).withColumn("part", every(groups)).groupBy("n", "block", "part")
    found = left.cogroup(right).applyInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0")

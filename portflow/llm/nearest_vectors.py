"""Exact top-k search by inner product, reading sorted lists only.

Vectors are searched in blocks.  A block holds two lists for each component, its
vectors sorted by that component from either end.  A query uses the list that
suits the sign of its own component.  What the lists gave until reading stopped,
and the values at which it stopped, bound the score of every vector from both
sides.  When only a few vectors can still reach the k best, reading stops and
the scores of those few are worked out in full.  Many queries read together, so
that their bounds are products of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portflow.llm.vectors import integer_vectors, matrix

#: Queries that go to the executors at once: 64 components take 16 MB.
QUERIES_AT_ONCE = 1 << 16
#: Bounds that a task holds at once.
BOUNDS_AT_ONCE = 1 << 22
#: Shares of the lists after which the bounds are looked at.
DEPTHS = (0.25, 0.5, 0.75, 0.875)
#: Vectors whose scores are cheaper to work out than to bound any closer, as a share of a block.
FEW = 0.02


class Best:
    """The k best (vector, score) of each query so far, of equal scores those with the smallest ids."""

    def __init__(self, queries: int, k: int):
        self.k, self.queries = k, queries
        self.query = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = np.append(self.query, query), np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < self.k]
        self.query, self.ids, self.scores = query[order], ids[order], scores[order]

    def bar(self) -> np.ndarray:
        """The score that another vector must reach; none (minus infinity) while a query has fewer than k."""
        end = np.searchsorted(self.query, np.arange(self.queries), "right")
        full = np.bincount(self.query, minlength=self.queries) == self.k
        bar = np.full(self.queries, -np.inf)
        bar[full] = self.scores[end[full] - 1]
        return bar


class Block:
    """Vectors with their sorted lists."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points.astype(np.int64)
        self.values = np.hstack([points, -points]).astype(np.float32)
        self.lists = np.sort(self.values, axis=0)[::-1]
        self.depth = 0

    def _bounds(self, weights: np.ndarray, own: tuple[np.ndarray, np.ndarray], unread: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Scores (vector, query) if components not read until the values ``stop`` were ``unread``."""
        scores = np.where(self.values > stop, self.values, unread) @ weights
        scores[own] = -np.inf
        return scores

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, bar: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of all vectors that can be among the k best and reach ``bar``, and maybe of others."""
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]).astype(np.float32).T
        # Rounding errors of single precision cannot push a bound below the score.
        slack = 2.0**-23 * (len(weights) + 2) * weights.sum(0) * np.abs(self.lists[[0, -1]]).max(initial=0)
        known = np.flatnonzero(np.isin(self.ids, query_ids))
        row, query = np.nonzero(self.ids[known][:, None] == query_ids)
        own, few = (known[row], query), max(k, FEW * len(self.ids)) * len(query_ids)
        for self.depth in range(self.depth, len(DEPTHS)):
            stop = self.lists[int(DEPTHS[self.depth] * len(self.ids))]
            if np.isinf(bar).any() and len(self.ids) > k:
                lower = self._bounds(weights, own, self.lists[-1], stop)
                bar = np.maximum(bar, np.partition(lower, -k, axis=0)[-k] - slack)
            left = self._bounds(weights, own, stop, stop) >= bar - slack
            left[own] = False
            if np.count_nonzero(left) <= few:
                break
        row, query = np.nonzero(left)
        scores = np.zeros(len(row), np.int64)
        step = BOUNDS_AT_ONCE // len(weights)
        for a in range(0, len(row), step):
            part = slice(a, a + step)
            scores[part] = (self.points[row[part]] * queries[query[part]]).sum(1)
        return query, self.ids[row], scores


def _search(table: DataFrame, queries: list, k: int) -> DataFrame:
    """The k best rows of each task for each query."""
    width = max(len(row.point) for row in queries)
    points = np.array([row.point + [0] * (width - len(row.point)) for row in queries], np.int32)
    shared = table.sparkSession.sparkContext.broadcast((np.array([row.vec_id for row in queries], np.int64), points))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, points = shared.value
        best, depth = Best(len(query_ids), k), 0
        for batch in batches:
            rows = matrix(batch.column(1))
            common = min(rows.shape[1], points.shape[1])
            block = Block(batch.column(0).to_numpy(), rows[:, :common])
            block.depth = depth
            bar, found = best.bar(), []
            step = max(1, BOUNDS_AT_ONCE // len(rows))
            for a in range(0, len(query_ids), step):
                part = slice(a, a + step)
                query, ids, scores = block.search(query_ids[part], points[part, :common].astype(np.int64), k, bar[part])
                found.append((query + a, ids, scores))
            best.add(*map(np.concatenate, zip(*found)))
            depth = min(block.depth, len(DEPTHS) - 1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query_ids[best.query], best.ids, best.scores)], ["query_id", "vec_id", "score"])

    return table.mapInArrow(search, "query_id long, vec_id long, score long")


def most_similar(
    vectors: DataFrame, is_query: Column, k: int, scale: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest integer inner product for each query.

    Queries are the vectors for which ``is_query``, a condition on vec_id, holds;
    candidates are all with another id.  Equal scores rank by id.  Which vectors
    are usable says ``integer_vectors``; rows without an id take no part.  Of
    vectors with different numbers of components the shorter counts as filled up
    with zeros.  Rows that share an id are one query, with the greatest of their
    vectors, and a candidate each.  A lone vector and an empty table give no rows.
    """
    table = integer_vectors(vectors, scale, None, id_column, vector_column).filter("vec_id is not null")
    queries = table.filter(is_query).groupBy("vec_id").agg(F.max("point").alias("point"))
    slices = -(-queries.count() // QUERIES_AT_ONCE)
    found = None
    for i in range(slices):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == i).collect()
        if part:
            rows = _search(table, part, k)
            found = rows if found is None else found.union(rows)
    if found is None:
        return table.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Exact search for the largest inner products, by ball trees.

The vectors are dealt into shards of bounded size, and each shard is arranged
as a tree of balls. No vector in a ball can have a larger inner product with a
query than the ball's centre plus the product of the query's length and the
ball's radius. So balls are opened in the order of that bound, and those
below the k-th best score found so far are never opened. A first round over
one shard gives every query such a score, which the search of all other
shards starts from.
"""

from __future__ import annotations

import heapq
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.work import written

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 256


def usable(vector: Column) -> Column:
    """Whether a vector is not null and has finite components only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


class BallTree:
    """Integer vectors in an order in which every ball is a range."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.argsort(ids)
        self.vectors = vectors
        self.balls: list[tuple[int, int, np.ndarray, float, tuple[int, ...]]] = []
        self._ball(0, len(ids))
        for start, end, *_, children in self.balls:
            if not children:  # equal scores go to the smaller id
                self.order[start:end] = self.order[start:end][np.argsort(ids[self.order[start:end]])]
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _ball(self, start: int, end: int) -> int:
        points = self.vectors[self.order[start:end]]
        centre = points.mean(0)
        distance = np.linalg.norm(points - centre, axis=1)
        place = len(self.balls)
        self.balls.append((start, end, centre, float(distance.max()), ()))
        if end - start > LEAF_VECTORS:
            far = points[distance.argmax()]
            across = points @ (points[np.linalg.norm(points - far, axis=1).argmax()] - far)
            half = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(across, half)]
            children = self._ball(start, start + half), self._ball(start + half, end)
            self.balls[place] = (*self.balls[place][:4], children)
        return place

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best ids and scores of each query, but for the query's own id; -inf where there are fewer.

        Scores below a query's ``floor`` may be left out.
        """
        best = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        lengths = np.linalg.norm(queries, axis=1) * (1 + 1e-9)
        bound = lambda ball, some: queries[some] @ self.balls[ball][2] + lengths[some] * self.balls[ball][3] * (1 + 1e-9) + 1e-6
        everyone, turn = np.arange(len(ids)), itertools.count()
        heap = [(0.0, next(turn), 0, everyone, bound(0, everyone))]
        while heap:
            _, _, ball, some, most = heapq.heappop(heap)
            worth = most >= np.maximum(best[some, -1], floor[some])
            some = some[worth]
            if not len(some):
                continue
            start, end, _, _, children = self.balls[ball]
            for child in children:
                most = bound(child, some)
                heapq.heappush(heap, (-most.max(), next(turn), child, some, most))
            if children:
                continue
            scores = queries[some] @ self.vectors[start:end].T
            scores[ids[some][:, None] == self.ids[start:end]] = -np.inf
            better = scores.max(1) >= best[some, -1]
            some, scores = some[better], scores[better]
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores = np.concatenate([best[some], np.take_along_axis(scores, top, 1)], 1)
            names = np.concatenate([found[some], self.ids[start:end][top]], 1)
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best[some], found[some] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
        return found, best


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.array(vectors.combine_chunks().flatten(), np.float64).reshape(len(vectors), -1)


def _searched(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search each shard for each block of queries that meets it: (query_id, id, score)."""

    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if queries.num_rows and items.num_rows:
            own = queries["id"].to_numpy()
            found, best = BallTree(items["id"].to_numpy(), _matrix(items["vector"])).search(
                own, _matrix(queries["vector"]), queries["floor"].to_numpy(), k
            )
            real = best > -np.inf
            out = [np.repeat(own, real.sum(1)), found[real], best[real].astype(np.int64)]
        return pa.table(dict(zip(["query_id", "id", "score"], out)))

    keys = ["size", "block", "shard"]
    return queries.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInArrow(run, "query_id long, id long, score long")


def largest_products(items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k items with the largest inner product with each query: (query_id, rank, id, score).

    Both tables have ``id`` and ``vector``, an array of integers; scores are
    exact below 2**53. An item is no answer to a query of the same id. Equal
    scores rank by id. Vectors that are null or hold nulls take no part, and
    only vectors of equal length are compared. With fewer than k items a query has fewer rows.
    """
    deal = lambda parts: F.pmod(F.xxhash64("id", F.lit(parts)), F.lit(parts))
    take = lambda rows: rows.where(usable(F.col("vector"))).select("id", "vector", F.size("vector").alias("size"))
    items, queries = written(take(items), "vectors"), written(take(queries), "queries")
    shards = -(-items.count() // SHARD_VECTORS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    items = items.withColumn("shard", deal(shards))
    queries = queries.withColumn("block", deal(blocks)).withColumn("floor", F.lit(float("-inf")))
    home = F.pmod(F.col("block"), F.lit(shards))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    copied = items.withColumn("block", numbers(blocks))
    first = written(_searched(queries.withColumn("shard", home), copied.where(F.col("shard") == home), k), "first-shard")
    floors = first.groupBy("query_id").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
    started = queries.drop("floor").join(floors.withColumnRenamed("query_id", "id"), "id", "left").withColumn(
        "floor", F.coalesce("least", F.lit(float("-inf")))
    )
    others = started.withColumn("shard", numbers(shards)).where(F.col("shard") != home)
    rest = _searched(others, copied.where(F.col("shard") != home), k)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")

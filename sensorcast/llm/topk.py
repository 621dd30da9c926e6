"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards, queries into blocks.  Each shard holds a ball
tree; a query visits the child with the larger upper bound first and skips
balls that cannot reach its current k-th score.  Every query first searches
one shard, and carries the k-th score found there to all others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import durable

LEAF = 1000
SCHEMA = "query_id long, query_key long, vec_id long, score long"


class Ball:
    """A ball around some rows of a matrix, split in two where they are many."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        own = points[rows]
        self.rows = rows
        self.centre = own.mean(axis=0)
        distance = np.linalg.norm(own - self.centre, axis=1)
        self.radius = distance.max()
        self.halves: tuple[Ball, Ball] | None = None
        if len(rows) > LEAF and self.radius > 0:
            far = own[distance.argmax()]
            other = own[np.linalg.norm(own - far, axis=1).argmax()]
            order = np.argsort(own @ (other - far), kind="stable")
            half = len(rows) // 2
            self.halves = Ball(points, rows[order[:half]]), Ball(points, rows[order[half:]])

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No row in the ball has a larger inner product with the query."""
        limit = queries @ self.centre + norms * self.radius
        return limit + 1e-9 * (np.abs(limit) + norms * (self.radius + np.linalg.norm(self.centre))) + 1e-9


class Search:
    """The best ``k`` rows of ``points`` for each query so far."""

    def __init__(self, points, ids, queries, query_ids, kth, k):
        self.points, self.ids, self.queries, self.query_ids, self.k = points, ids, queries, query_ids, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.kth = kth.copy()
        self.best = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))

    def visit(self, ball: Ball, active: np.ndarray) -> None:
        active = active[ball.bound(self.queries[active], self.norms[active]) >= self.kth[active]]
        if not len(active):
            return
        if ball.halves is None:
            self._score(ball.rows, active)
            return
        left, right = ball.halves
        limits = [half.bound(self.queries[active], self.norms[active]) for half in ball.halves]
        left_first = limits[0] >= limits[1]
        self.visit(left, active[left_first])
        self.visit(right, active[~left_first])
        self.visit(right, active[left_first])
        self.visit(left, active[~left_first])

    def _score(self, rows: np.ndarray, active: np.ndarray) -> None:
        scores = self.queries[active] @ self.points[rows].T
        hit = (scores >= self.kth[active, None]) & (self.ids[rows] != self.query_ids[active, None])
        q, r = np.nonzero(hit)
        # Only the queries at hand change, so the others' rows are left out of the sort.
        mine = np.isin(self.best[0], active)
        query = np.concatenate([self.best[0][mine], active[q]])
        score = np.concatenate([self.best[1][mine], scores[q, r]])
        vec_id = np.concatenate([self.best[2][mine], self.ids[rows][r]])
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.kth[query[full]] = np.maximum(self.kth[query[full]], score[full])
        top = rank < self.k
        self.best = tuple(np.concatenate([old[~mine], new[top]])
                          for old, new in zip(self.best, (query, score, vec_id)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Search each pair of a query block and a shard; both sides have its key (width, block, shard)."""

    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not asked.num_rows or not stored.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, ["query_id", "query_key", "vec_id", "score"])
        width = asked.column("width")[0].as_py()
        points = _matrix(stored.column("vector"), width)
        search = Search(points, stored.column("vec_id").to_numpy(), _matrix(asked.column("vector"), width),
                        asked.column("vec_id").to_numpy(), asked.column("kth").to_numpy(), k)
        search.visit(Ball(points, np.arange(len(points))), np.arange(asked.num_rows))
        query, score, vec_id = search.best
        rows = pa.array(query)
        return pa.table([asked.column("vec_id").take(rows), asked.column("query_key").take(rows), pa.array(vec_id),
                         pa.array(score.astype(np.int64))], ["query_id", "query_key", "vec_id", "score"])

    key = ["width", "block", "shard"]
    # Both sides may stem from one table, so the queries' columns get identities of their own.
    queries = queries.select(*[F.col(c).alias(c) for c in (*key, "vec_id", "query_key", "vector", "kth")])
    return queries.groupBy(*key).cogroup(vectors.groupBy(*key)).applyInArrow(run, SCHEMA)


def _best(found: DataFrame, k: int) -> DataFrame:
    place = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, shard_rows: int = 20_000, block_rows: int = 10_000,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of whole numbers whose
    products add up to less than 2**53.  Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller vec_id.  Rows with the query's own id are
    no candidates.  Repeated queries are answered once.  Vectors of another
    length than the query's, and rows without an id, take no part.
    """
    width = F.size("vector")
    asked = durable(
        queries.filter("vec_id is not null").select("vec_id", "vector", width.alias("width"))
        .withColumn("query_key", F.xxhash64("vector")).dropDuplicates(["vec_id", "query_key"])
    )
    stored = durable(vectors.filter("vec_id is not null").select("vec_id", "vector", width.alias("width")))
    shards = max(1, math.ceil(stored.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / block_rows))
    number = F.monotonically_increasing_id()
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
    stored = stored.withColumn("shard", F.pmod(F.xxhash64("vec_id", number), F.lit(shards)))
    every_block = stored.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    home = F.pmod("block", F.lit(shards))
    first = _search(asked.withColumn("shard", home).withColumn("kth", F.lit(float("-inf"))),
                    every_block.filter(F.col("shard") == home), k)
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    first = durable(first)
    kth = _best(first, k).filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "query_key", F.col("score").cast("double").alias("kth"))
    others = (
        asked.join(kth, ["vec_id", "query_key"], "left").fillna(float("-inf"), ["kth"])
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
        .filter(F.col("shard") != home)
    )
    rest = _search(others, every_block.filter(F.col("shard") != home), k)
    return _best(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null, or hold a null, infinite or undefined component,
    are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & ~bad).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))

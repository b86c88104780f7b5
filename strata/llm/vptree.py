"""Nearest neighbours by inner product through vantage-point trees.

The vectors are dealt into shards of bounded size, and each shard gets a tree: a node holds a
vantage point and splits the other vectors by their distance from it at the median. A search
skips the far side of a node if the triangle inequality shows that nothing there can be nearer
than the neighbours already found.

The largest inner product is turned into the smallest distance by one more component, which
brings all vectors of a shard to one length and is 0 in queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.vectors import matrix, usable
from strata.session import ensure_checkpoint_dir

SHARD = 8192
LEAF = 256


def products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """All inner products, each summed in the same order, so that equal vectors tie exactly."""
    return np.einsum("qd,pd->qp", queries, points, optimize=False)


class Tree:
    """A vantage-point tree over the rows of `points`, for searches by inner product."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        lengths = (points**2).sum(axis=1)
        self.longest = float(lengths.max(initial=0.0))
        self.raised = np.hstack((points, np.sqrt(np.maximum(self.longest - lengths, 0.0))[:, None]))
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, rows: np.ndarray):
        """A leaf is an array of rows; a node is (vantage point, median distance, near, far)."""
        if len(rows) <= LEAF:
            return rows
        centre = self.raised[rows].mean(axis=0)
        vantage = self.raised[rows[((self.raised[rows] - centre) ** 2).sum(axis=1).argmax()]]
        away = np.sqrt(((self.raised[rows] - vantage) ** 2).sum(axis=1))
        median = float(np.median(away))
        near = away <= median
        if near.all():  # mostly copies of one vector
            return rows
        return vantage, median, self._grow(rows[near]), self._grow(rows[~near])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's k nearest rows, without the row whose id is `own`.

        Missing ones have the score -inf. A far side is skipped if its least possible distance
        times `factor` exceeds that of the k-th neighbour: 1 is exact, more is faster.
        """
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        squares = (queries**2).sum(axis=1)
        raised = np.hstack((queries, np.zeros((len(queries), 1))))

        def visit(node, asking: np.ndarray) -> None:
            if not len(asking):
                return
            if isinstance(node, np.ndarray):
                for at in range(0, len(node), LEAF):
                    self._offer(node[at : at + LEAF], asking, queries, own, scores, ids)
                return
            vantage, median, near, far = node
            away = np.sqrt(((raised[asking] - vantage) ** 2).sum(axis=1))
            inside = away <= median
            visit(near, asking[inside])
            visit(far, asking[~inside])
            # Distance of the k-th neighbour so far, with a margin for rounding.
            reach = np.sqrt(np.maximum(squares[asking] + self.longest - 2 * scores[asking, -1], 0.0)) * (1 + 1e-9) + 1e-9
            still = np.abs(away - median) * factor <= reach
            visit(far, asking[inside & still])
            visit(near, asking[~inside & still])

        visit(self.root, np.arange(len(queries)))
        return scores, ids

    def _offer(self, rows, asking, queries, own, scores, ids) -> None:
        found = products(queries[asking], self.points[rows])
        found[self.ids[rows] == own[asking][:, None]] = -np.inf
        better = found.max(axis=1) >= scores[asking, -1]
        asking, found = asking[better], found[better]
        every = np.hstack((scores[asking], found))
        names = np.hstack((ids[asking], np.broadcast_to(self.ids[rows], found.shape)))
        names[every == -np.inf] = np.iinfo(np.int64).max
        best = np.lexsort((names, -every), axis=1)[:, : scores.shape[1]]
        scores[asking] = np.take_along_axis(every, best, axis=1)
        ids[asking] = np.take_along_axis(names, best, axis=1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors with the largest inner product.

    A query's own id is never among its neighbours; ties go to the smaller id. Vectors and queries
    that are NULL, zero or not finite, or have no id, take no part; of rows with equal ids and
    vectors one counts. factor 1 gives exactly the nearest ones, a larger one may miss some.

    Queries are dealt into blocks, and every block meets every shard in a task of its own; each
    returns k rows per query at most.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
        ).distinct().checkpoint()

    points, asked = clean(vectors), clean(queries)
    shards, blocks = (max(1, -(-rows.count() // SHARD)) for rows in (points, asked))
    dealt = F.xxhash64("vec_id")
    there = points.select(
        F.pmod(dealt, F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "vec_id", "vector"
    )
    asking = asked.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(dealt, F.lit(blocks)).alias("block"), "vec_id", "vector"
    )

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        own = asked["vec_id"].to_numpy()
        tree = Tree(matrix(there["vector"]), there["vec_id"].to_numpy())
        scores, ids = tree.search(matrix(asked["vector"]), own, k, factor)
        found = scores > -np.inf
        return pa.table({"query_id": np.repeat(own, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]})

    found = asking.groupBy("shard", "block").cogroup(there.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own, and the two together form a grid of cells;
a vector lies in the cell of its nearest centroid on either side. To find a vector's neighbours,
cells are visited in the order of how far the vector is from entering them (its distance from
the planes that bound its own cell), the nearest pair of sides first, and everything in a
visited cell is verified by cosine in double precision.

How far to go follows from the least cosine: it bounds the distance to a neighbour. A neighbour
in any direction is found when cells up to that distance are visited, a reach of 1. As only a
small part of a difference in many dimensions points straight at one plane, far fewer cells often
give nearly all links. How much less will do depends on the data, so it is measured: some vectors
are compared with all others, and the reach is the least that finds the wanted share of their links.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import matrix, sample, usable
from strata.operators.components import connected_components
from strata.session import ensure_checkpoint_dir

BLOCK = 2048
# Centroids of either half by default: as many as leave about PER_CELL vectors in a cell of the grid.
LEAST_CENTROIDS, MOST_CENTROIDS, PER_CELL = 16, 128, 200
STEPS = 100  # in which a reach from 0 to 1 is measured
LEAST_REACH = 0.35  # costs little in many dimensions and finds links that a sample does not show


def fit_codebook(points: np.ndarray, size: int, steps: int = 15, seed: int = 0) -> np.ndarray:
    """k-means centroids of the points; fewer than `size` if there are fewer distinct points."""
    points = np.unique(points, axis=0)
    drawn = np.random.default_rng(seed).permutation(len(points))[:size]
    centroids = points[drawn]
    for _ in range(steps):
        nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids)
    return centroids


def entry_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """How far each point is from the plane between its own centroid and every other; own: 0."""
    apart = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    own = apart.argmin(axis=1)
    between = np.sqrt(((centroids[:, None] - centroids) ** 2).sum(axis=2))[own]
    gap = apart - apart[np.arange(len(points)), own][:, None]
    far = np.divide(gap, 2 * between, out=np.zeros_like(gap), where=between > 0)
    return np.maximum(far, 0.0)


def nearest_cells(left: np.ndarray, right: np.ndarray, limit: float) -> Iterator[int]:
    """Cells in ascending order of left**2 + right**2, while that is at most limit**2.

    The multi-sequence walk: both sides are sorted, and a cell joins the queue once its
    predecessors on both sides have been visited, so the queue stays small.
    """
    rows, columns = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    a, b = (left[rows] ** 2).tolist(), (right[columns] ** 2).tolist()
    queue, width = [(a[0] + b[0], 0, 0)], len(b)
    done = [0] * len(a)  # how many cells of each row have been visited
    while queue:
        far, i, j = heapq.heappop(queue)
        if far > limit**2:
            return
        yield rows[i] * width + columns[j]
        done[i] = j + 1
        if i + 1 < len(a) and done[i + 1] == j:
            heapq.heappush(queue, (a[i + 1] + b[j], i + 1, j))
        if j + 1 < width and (i == 0 or done[i - 1] > j + 1):
            heapq.heappush(queue, (a[i] + b[j + 1], i, j + 1))


def _roots(linked: np.ndarray) -> np.ndarray:
    """For rows, then columns of a table of links: the first row or column they are linked with,
    over any number of links."""
    rows, columns = np.nonzero(linked)
    columns = columns + len(linked)
    root = np.arange(sum(linked.shape))
    while True:
        least = np.minimum(root[rows], root[columns])
        risen = root.copy()
        np.minimum.at(risen, rows, least)
        np.minimum.at(risen, columns, least)
        risen = risen[risen]
        if (risen == root).all():
            return root
        root = risen


def least_reach(needed: dict[int, int], recall: float) -> float:
    """The least reach that finds a share `recall` of links, from how many need each of STEPS steps.

    Three more links than seen count as missed, so that few links do not pass for proof; too few to
    tell give 1, at which every link is found.
    """
    spare = (1 - recall) * sum(needed.values()) - 3
    reach = STEPS
    while reach > 0 and (spare := spare - needed.get(reach, 0)) >= 0:
        reach -= 1
    return reach / STEPS


def measured_reach(distinct: DataFrame, asked: np.ndarray, books: tuple[np.ndarray, np.ndarray], least_cosine: float, recall: float) -> float:
    """The reach that `recall` takes, from the links of the unit vectors `asked`, which are rows of
    `distinct`, with all its rows."""
    half, farthest = books[0].shape[1], math.sqrt(max(2 - 2 * least_cosine, 1e-12))
    left, right = entry_distances(asked[:, :half], books[0]), entry_distances(asked[:, half:], books[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = np.zeros(STEPS + 1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                units = matrix(batch.slice(at, 1000)["vector"])
                units /= np.linalg.norm(units, axis=1)[:, None]
                a, b = np.nonzero(asked @ units.T >= least_cosine)
                cells = [entry_distances(part, book).argmin(axis=1) for part, book in zip((units[:, :half], units[:, half:]), books)]
                far = np.hypot(left[a, cells[0][b]], right[a, cells[1][b]]) / farthest
                needed += np.bincount(np.minimum(np.ceil(far * STEPS), STEPS).astype(np.int64), minlength=STEPS + 1)
        yield pa.RecordBatch.from_pydict({"step": pa.array(np.arange(STEPS + 1)), "n": pa.array(needed)})

    rows = distinct.select("vector").mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).collect()
    needed = {row["step"]: row["n"] for row in rows}
    needed[0] = max(needed.get(0, 0) - len(asked), 0)  # each vector meets itself
    return max(LEAST_REACH, least_reach(needed, recall))


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.9, recall: float = 0.99, codebook: int | None = None,
                    fit_rows: int = 10_000, asked_rows: int = 1000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors`.

    Vectors link when their cosine is at least `least_cosine`; n_links counts a vector's direct
    links, component_id is the smallest id it is connected with, kept tells whether that is its
    own. Vectors that are NULL, zero or not finite, or have no id, link with nothing. Equal vectors
    are searched once and counted as often as they occur, so a repeated row links with its twin;
    different vectors under one id count as linked.

    recall: the share of links to find at least; 1 finds all. The reach for it is measured on the links that
    `asked_rows` vectors, those whose ids have the smallest hashes, have with all vectors.

    A link found from either side counts for both of its ends.

    The codebooks of `codebook` centroids each (by default more for larger tables) are fitted on
    `fit_rows` vectors; every vector is indexed. Cells are cut into
    blocks of bounded size on both sides, so a cell with a large share of all vectors is spread over
    many tasks, and each block returns no more rows than it has vectors.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(usable(vector_col) & F.col(id_col).isNotNull(), F.col(vector_col)).alias("vector"))
    distinct = (
        rows.where(F.col("vector").isNotNull()).groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")).checkpoint()
    )
    fitted = sample(distinct, fit_rows, "node")
    if not len(fitted):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    fitted /= np.linalg.norm(fitted, axis=1)[:, None]
    half = fitted.shape[1] // 2
    if codebook is None:
        codebook = min(MOST_CENTROIDS, max(LEAST_CENTROIDS, math.isqrt(distinct.count() // PER_CELL)))
    books = fit_codebook(fitted[:, :half], codebook), fit_codebook(fitted[:, half:], codebook)
    reach = measured_reach(distinct, fitted[:asked_rows], books, least_cosine, recall) if recall < 1 else 1.0
    limit = reach * math.sqrt(2 - 2 * least_cosine)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                units = matrix(part["vector"])
                units /= np.linalg.norm(units, axis=1)[:, None]
                left, right = entry_distances(units[:, :half], books[0]), entry_distances(units[:, half:], books[1])
                cells = [list(nearest_cells(a, b, limit)) for a, b in zip(left, right)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells, pa.list_(pa.int32()))], [*part.schema.names, "cells"])

    kind = distinct.schema["vector"].dataType.simpleString()
    visited = distinct.mapInArrow(visit, f"vector {kind}, node long, weight long, cells array<int>").checkpoint()
    visits = visited.select("vector", "node", "weight", "cells", F.posexplode("cells").alias("turn", "cell"))

    # Blocks per cell: of the vectors that lie in it, and of those that visit it. Bounded by the grid.
    sizes = visits.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("turn") == 0) / BLOCK).cast("int").alias("n_inside"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_asking")
    ).where(F.col("n_inside") > 0)
    placed = visits.join(F.broadcast(sizes), "cell")
    inside = placed.where(F.col("turn") == 0).select(
        "cell", F.pmod(F.xxhash64("node"), "n_inside").alias("a"), F.explode(F.sequence(F.lit(0), F.col("n_asking") - 1)).alias("b"),
        "node", "weight", "vector", "cells",
    ).toDF("cell", "a", "b", "node", "weight", "vector", "cells")  # columns of its own, apart from those of `asking`
    asking = placed.select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_inside").cast("long") - 1)).alias("a"),
        F.pmod(F.xxhash64("node"), "n_asking").cast("int").alias("b"), "node", "weight", "vector", F.col("cells")[0].alias("home"),
    )

    def verify(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return pa.table({"node": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64())})
        x, y = matrix(asked["vector"]), matrix(there["vector"])
        x /= np.linalg.norm(x, axis=1)[:, None]
        y /= np.linalg.norm(y, axis=1)[:, None]
        a, b = asked["node"].to_numpy(), there["node"].to_numpy()
        linked = x @ y.T >= least_cosine
        linked |= a[:, None] == b
        links = linked @ there["weight"].to_numpy().astype(np.float64)
        # Those found there that do not visit the asking vector's cell learn of the link only here.
        cells = there["cells"].combine_chunks()
        visits = np.zeros((len(b), len(books[0]) * len(books[1])), dtype=bool)
        visits[np.repeat(np.arange(len(b)), pa.compute.list_value_length(cells).to_numpy()), cells.flatten().to_numpy()] = True
        unasked = linked & ~visits[:, asked["home"].to_numpy()].T
        links = np.concatenate((links, asked["weight"].to_numpy().astype(np.float64) @ unasked))
        nodes = np.concatenate((a, b))
        found = pa.table({
            "node": nodes, "root": nodes[_roots(linked)], "n_links": links.astype(np.int64),
        })
        return found.filter((found["n_links"].to_numpy() > 0) | (found["node"].to_numpy() != found["root"].to_numpy()))

    found = (
        asking.groupBy("cell", "a", "b").cogroup(inside.groupBy("cell", "a", "b"))
        .applyInArrow(verify, "node long, root long, n_links long").checkpoint()
    )
    # A vector finds itself once; its copies stay in the count.
    counted = found.groupBy("node").agg((F.sum("n_links") - 1).alias("n_links"))
    joined = connected_components(found.where(F.col("node") != F.col("root")), "node", "root").withColumnRenamed("node", "member")
    summary = distinct.join(counted, "node").join(joined, F.col("node") == F.col("member"), "left").select(
        F.col("vector").alias("_vector"), "n_links", F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(summary, F.col("vector") == F.col("_vector"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )

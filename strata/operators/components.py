"""Connected components of a graph held as an edge table, for graphs of any size.

The two-star contraction keeps the table no larger than the input and needs a number of rounds
that grows with the logarithm of the longest chain: in a large-star round every node points its
greater neighbours to the smallest node it knows; in a small-star round every node points
itself and its smaller neighbours there. When nothing changes, each component is one star
around its smallest node. Minima are grouped aggregates (combined before the shuffle), and the
joins are equality joins that adaptive execution can split, so a node with a large share of all
edges is no single hot task. They merge sorted rows: a broadcast would gather a table of nodes on
Spark's driver in every round. Each round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def _hook(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with m, the smaller of u and the least v that stands with u."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_u"), F.least("u", "m").alias("m"))
    return pairs.join(least.hint("merge"), F.col("u") == F.col("_u")).select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _hook(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """edges: u > v in every row, as the large star leaves them."""
    hooked = _hook(edges)
    ends = F.explode(F.array("u", "v"))
    return hooked.select(ends.alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per node that has an edge to another node.

    `component` is the smallest node of the component. Nodes may be of any type that Spark
    orders; NULL ends, loops and repeated edges are ignored. Nodes without edges are absent.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    # Count and order-free digest of the edge set: equal digests end the loop.
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))]
    seen = current.agg(*digest).first()
    while True:
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
        now = current.agg(*digest).first()
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("v").alias("node")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )

"""Graph algorithms on edge DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixed point.  The loop on the
driver only decides when to stop (one small count or sum per round); the data
stays in executors.  Lineage is cut with ``checkpoint()`` every few rounds,
which writes to the cluster's shared checkpoint folder, so a lost executor
never forces a replay of all earlier rounds.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014),
which converge in O(log^2 n) rounds and turn every component into a star
around its least node.  Per-node minima are aggregations with map-side
combining, so a node with a huge degree never lands in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import with_surrogate_key
from starmart.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """For each node u, links every larger neighbour to the least of u and its neighbours."""
    d = _both_ways(edges)
    m = d.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (
        d.where(F.col("dst") > F.col("src"))
        .join(m, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """For each node u, links u and its smaller neighbours to the least of them."""
    d = _both_ways(edges).where(F.col("dst") <= F.col("src"))
    m = d.groupBy("src").agg(F.min("dst").alias("m"))
    linked = d.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select("src", F.col("m").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge points from a node to a root and no node has two edges.

    Edges after a small-star round point from larger to smaller nodes, so this
    means each component has become one star around its least node.
    """
    roots_with_parent = e.join(e.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
    multi_parent = e.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return roots_with_parent.limit(1).count() == 0 and multi_parent.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of an undirected edge list ``(src, dst)``; component is the least node.

    Node ids can be of any orderable type (strings compare by code point).
    Every round's edge set is checkpointed, so each round reads only the last.
    """
    e0 = _checkpoint(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    nodes = _both_ways(e0).select(F.col("src").alias("node")).distinct()
    e = e0.where(F.col("src") != F.col("dst"))
    for _ in range(max_rounds):
        e = _checkpoint(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(parent, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _rank_step(d: DataFrame, ranks: DataFrame, damping: float, n: int, weight: float = 1.0) -> DataFrame:
    """`ranks` moved by `weight` times what a plain step would change; `d` has a row without degree from each node to itself."""
    factor = F.when(F.col("degree").isNull(), F.lit(1 - weight)).otherwise(F.lit(weight * damping) / F.col("degree"))
    received = d.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.sum(factor * F.col("rank")).alias("s"))
    return received.select("node", (F.lit(weight * (1 - damping) / n) + F.col("s")).alias("rank"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300, block: int = 10
) -> DataFrame:
    """(node, degree, rank) of an undirected, unweighted graph given as distinct edges ``(src, dst)``.

    rank(v) = (1 - d) / N + d * sum over neighbours w of rank(w) / degree(w),
    iterated from the uniform vector until the L1 change of one step is below
    `tol`.  Every node has a neighbour, so ranks keep summing to 1.  Steps run
    `block` at a time in one plan, which is then checkpointed; the change is
    measured on the block's last step.

    In an undirected graph the eigenvalues of a step are real and lie between
    -d and d.  All steps of a block but the last are therefore weighted by the
    roots of a Chebyshev polynomial, which reaches the same fixed point in
    about a third of the steps.  A step shuffles one number for each edge;
    nodes are numbered to keep these rows short.
    """
    d = _both_ways(edges).distinct()
    degrees = d.groupBy(F.col("src").alias("name")).agg(F.count(F.lit(1)).alias("degree"))
    nodes = _checkpoint(with_surrogate_key(degrees, "node"))
    n = nodes.count()
    src = nodes.select(F.col("name").alias("src"), F.col("node").alias("s"), "degree")
    dst = nodes.select(F.col("name").alias("dst"), F.col("node").alias("t"))
    numbered = d.join(src, "src").join(dst, "dst").select(F.col("s").alias("src"), F.col("t").alias("dst"), "degree")
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(None).cast("bigint").alias("degree"))
    d = _checkpoint(numbered.unionByName(own))
    weights = [1 / (1 - damping * math.cos(math.pi * (2 * k + 1) / (2 * block - 2))) for k in range(block - 1)]
    ranks = nodes.select("node", F.lit(1.0 / max(n, 1)).alias("rank"))
    done = 0
    while n and done < max_iter:
        prev = ranks
        for weight in weights:
            prev = _rank_step(d, prev, damping, n, weight)
        new = _rank_step(d, prev, damping, n)
        both = _checkpoint(new.join(prev.withColumnRenamed("rank", "prev"), "node"))
        done += block
        ranks = both.select("node", "rank")
        if both.agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0] < tol:
            break
    return nodes.join(ranks, "node").select(F.col("name").alias("node"), "degree", "rank")

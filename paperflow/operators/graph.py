"""Connected components of an undirected graph, with DataFrame joins and aggregations.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) rewires edges toward the smallest node of
each neighbourhood until every component is a star around its smallest member.  Each
round is a few aggregations and joins, the number of rounds grows with the log of the
component size, and a hub node is reduced by partial aggregation before its shuffle.
Every round's edge set is checkpointed into the cluster's checkpoint folder, so the
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperflow.session import ensure_reliable_checkpoints


def canonical(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Undirected edges as distinct (a, b) with a > b; self-loops dropped."""
    return (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        e.select(F.col("b").alias("x"), F.col("a").alias("y")))


def large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's closed-neighbourhood minimum."""
    d = _both_ways(e)
    low = d.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    return canonical(d.where(F.col("y") > F.col("x")).join(low, "x").select(F.col("y").alias("a"), F.col("m").alias("b")))


def small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = e.groupBy("a").agg(F.min("b").alias("m"))
    j = e.join(low, "a")
    return canonical(j.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        j.select(F.col("a"), F.col("m").alias("b"))))


def same_edges(e: DataFrame, f: DataFrame) -> bool:
    """True when two distinct edge sets are equal, decided in one job: every edge of the
    union must occur in both."""
    both = e.select("a", "b").unionByName(f.select("a", "b")).groupBy("a", "b").count()
    return both.where(F.col("count") != 2).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node reachable."""
    ensure_reliable_checkpoints(edges.sparkSession)
    e, converged = canonical(edges).checkpoint(), False
    while not converged:
        following = small_star(large_star(e)).checkpoint()
        e, converged = following, same_edges(e, following)
    # Converged: each component is a star whose centre is its smallest node.
    centres = e.groupBy("a").agg(F.min("b").alias("component"))
    roots = e.select(F.col("b").alias("a")).distinct().join(centres, "a", "left_anti") \
        .select("a", F.col("a").alias("component"))
    return centres.unionByName(roots).select(F.col("a").alias("node"), "component")

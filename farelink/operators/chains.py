"""Chains of follow-on trips: connected components and longest paths over the links.

Trips are nodes and default links are edges. Both computations are
iterative; every round is a handful of grouped aggregates and joins, and
its result is written to a folder of the run and read back, so the lineage
never grows with the number of rounds and a lost executor only repeats the
current round.

Connected components use the large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which
converge in O(log² n) rounds whatever the shape of the graph. A minimum
over a node's neighbours is a grouped aggregate, partial on the map side,
so a node with very many neighbours is never gathered into one place.

Longest paths start from all nodes and follow the edges one step a round. A
node's depth is the last round that reaches it, so rounds write only the
nodes they reach, fewer each time; their number is the length of the longest
chain.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _persist(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest of u and its neighbours."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its neighbours not above it to the smallest of them."""
    sym = _both_ways(edges)
    down = sym.where(F.col("v") <= F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    pairs = down.join(low, "u").select(F.col("v").alias("u"), "m").unionByName(
        low.select("u", "m"))
    return pairs.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Component of every node that has an edge: (node, component), component = smallest node id.

    ``edges`` has long columns ``u`` and ``v``, read as undirected; self
    edges are ignored. ``work_dir`` is a new folder of the caller's run.
    """
    current = _persist(edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), work_dir, "round-0")
    for k in count(1):
        nxt = _persist(_small_star(_large_star(current)), work_dir, f"round-{k}")
        if nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty():
            break
        current = nxt
    sym = _both_ways(current)
    return sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component")).select(
        F.col("u").alias("node"), "component")


def longest_path_depths(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Number of nodes on the longest directed path ending at each node: (node, depth).

    ``nodes`` has a long column ``node``; ``edges`` has ``u`` → ``v`` and
    must form a DAG. Self edges are ignored.
    """
    arcs = _persist(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct(), work_dir, "arcs")
    found = arcs.select(F.col("v").alias("node")).distinct()
    # No path has more arcs than there are nodes they leave, so a further round means a cycle.
    for k in range(arcs.select("u").distinct().count() + 1):
        # What this round reaches ends a path of one more node than what the last one reached.
        reached = _persist(found.withColumn("depth", F.lit(k + 2).cast("bigint")), work_dir, f"reached-{k}")
        if reached.isEmpty():
            rounds = nodes.sparkSession.read.parquet(*[os.path.join(work_dir, f"reached-{i}") for i in range(k + 1)])
            depths = rounds.groupBy("node").agg(F.max("depth").alias("depth"))
            return (nodes.select("node").join(depths, "node", "left")
                    .select("node", F.coalesce("depth", F.lit(1).cast("bigint")).alias("depth")))
        found = arcs.join(reached.select(F.col("node").alias("u")), "u").select(F.col("v").alias("node")).distinct()
    raise ValueError("the edges hold a cycle")

"""Connected components by contraction in random order.

In each round every node picks, among itself and its neighbours, the node of
lowest random rank; picked nodes stand for those that picked them, and the
edges between different picks remain. A fixed fraction of the nodes goes
in each round whatever the shape of the graph, so rounds grow with the
logarithm of its size. Picking is a grouped minimum with partial
aggregation, so a node with very many neighbours is never gathered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.storage import run_dir, write_parquet


def component_ids(edges: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``edges`` (u, v): the smallest node reachable from it.

    Edges may repeat and may stand in either direction; loops are allowed.
    Each round is written and read again, which cuts the lineage.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    rounds = []
    edges = write_parquet(edges.select("u", "v"), os.path.join(folder, "edges"))
    while edges.where("u <> v").limit(1).count():
        seed = len(rounds)
        rank = F.struct(F.xxhash64(F.lit(seed), "v").alias("rank"), F.col("v").alias("pick"))
        # Every node is its own neighbour, so it may pick itself.
        ends = edges.select("u", "v").union(edges.select("v", "u"))
        around = ends.union(ends.select("u", F.col("u").alias("v")))
        picks = write_parquet(around.groupBy("u").agg(F.min(rank).alias("low")).select(F.col("u").alias("node"), "low.pick"),
                              os.path.join(folder, f"picks-{seed}"))
        rounds.append(picks)
        edges = write_parquet(
            edges.join(picks.withColumnsRenamed({"node": "u", "pick": "a"}), "u")
            .join(picks.withColumnsRenamed({"node": "v", "pick": "b"}), "v").where("a <> b")
            .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct(),
            os.path.join(folder, f"edges-{seed}"))
    if not rounds:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).distinct()
    roots = rounds[0]
    for picks in rounds[1:]:
        further = picks.select(F.col("node").alias("pick"), F.col("pick").alias("next"))
        roots = roots.join(further, "pick", "left").select("node", F.coalesce("next", "pick").alias("pick"))
    # A component's root is a node picked at random; its smallest node gives the name.
    roots = write_parquet(roots, os.path.join(folder, "roots"))
    return roots.join(roots.groupBy("pick").agg(F.min("node").alias("component_id")), "pick").select("node", "component_id")

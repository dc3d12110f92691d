"""One follow-on pickup per dropoff and one dropoff per pickup: a greedy matching of links.

Edges are candidate links u → v with a weight; a smaller weight is a more
plausible continuation (a shorter wait, then a shorter distance). Each
round every dropoff u names its best remaining edge and every pickup v its
best remaining edge; an edge named by both ends is matched, and every
other edge at a matched dropoff or pickup is dropped. Equal weights are
ordered by a hash of both ends, then by the ends, so the order is total, the
globally best remaining edge is matched in every round, and the result is
exactly the greedy matching in that order. The hash spreads ties: ordered by
the ends alone, a stand where all weights are equal would match one pair a
round. A node's best edge is a grouped minimum, combined on the
map side, so a busy stand is never gathered into one task. Each round is
written to the run's folder and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greedy_matching(edges: DataFrame, work_dir: str) -> DataFrame:
    """Matched edges of ``edges`` (long ``u``, long ``v``, sortable ``weight``): u, v, weight.

    Edges with u = v are ignored. ``work_dir`` is a new folder of the
    caller's run.
    """
    key = F.struct("weight", F.xxhash64("u", "v").alias("tie"), "u", "v")
    remaining_path = os.path.join(work_dir, "edges-0")
    edges.where(F.col("u") != F.col("v")).select("u", "v", "weight").write.parquet(remaining_path)
    remaining = edges.sparkSession.read.parquet(remaining_path)
    matched_paths = []
    while not remaining.isEmpty():
        k = len(matched_paths) + 1
        keyed = remaining.withColumn("_k", key)
        best_out = keyed.groupBy("u").agg(F.min("_k").alias("_best_out"))
        best_in = keyed.groupBy("v").agg(F.min("_k").alias("_best_in"))
        chosen = (keyed.join(best_out, "u").join(best_in, "v")
                  .where((F.col("_k") == F.col("_best_out")) & (F.col("_k") == F.col("_best_in")))
                  .select("u", "v", "weight"))
        path = os.path.join(work_dir, f"matched-{k}")
        chosen.write.parquet(path)
        chosen = edges.sparkSession.read.parquet(path)
        matched_paths.append(path)
        left = (remaining.join(chosen.select("u"), "u", "left_anti")
                .join(chosen.select("v"), "v", "left_anti"))
        remaining_path = os.path.join(work_dir, f"edges-{k}")
        left.select("u", "v", "weight").write.parquet(remaining_path)
        remaining = edges.sparkSession.read.parquet(remaining_path)
    if not matched_paths:
        return remaining.select("u", "v", "weight").where(F.lit(False))
    return edges.sparkSession.read.parquet(*matched_paths)

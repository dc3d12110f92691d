"""The round-based matching equals the sequential greedy matching in weight order."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from farelink.operators import matching


def _greedy(edges):
    used_u, used_v, out = set(), set(), set()
    for w, u, v in sorted((w, u, v) for u, v, w in edges if u != v):
        if u not in used_u and v not in used_v:
            used_u.add(u)
            used_v.add(v)
            out.add((u, v))
    return out


def test_matching_equals_sequential_greedy(spark, tmp_path):
    rnd = random.Random(5)
    # Made-up dense candidate graph with many ties in the first weight field.
    edges = [(rnd.randrange(40), rnd.randrange(40), rnd.randrange(6)) for _ in range(400)]
    edges = list({(u, v): (u, v, w) for u, v, w in edges}.values())
    df = spark.createDataFrame(edges, "u long, v long, w long").select(
        "u", "v", F.struct("w").alias("weight"))
    got = {(r.u, r.v) for r in matching.greedy_matching(df, str(tmp_path)).collect()}
    want = _greedy([(r.u, r.v, (r.weight.w, r.tie, r.u, r.v)) for r in df.withColumn("tie", F.xxhash64("u", "v")).collect()])
    assert got == want


def test_equal_weights_need_few_rounds(spark, tmp_path):
    """Made-up stand: 40 dropoffs and 40 pickups, each pair equally good."""
    df = spark.range(1600).select(F.floor(F.col("id") / 40).alias("u"), (F.col("id") % 40 + 100).alias("v"), F.lit(0).alias("weight"))
    assert matching.greedy_matching(df, str(tmp_path)).count() == 40
    assert len([f for f in os.listdir(tmp_path) if f.startswith("matched-")]) <= 12

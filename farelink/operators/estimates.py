"""Approximate answers where an exact one would cost a shuffle of every row.

* Gap quantiles come from a histogram of whole seconds, so only the
  fractions of a second are lost.
* Distinct points use ``approx_count_distinct`` (HyperLogLog++).
* Heavy hitters find candidates on a sample, then count the candidates
  exactly; the full table is never shuffled by point.
* The sampled link count joins a Bernoulli sample of dropoffs against
  every pickup and scales the count up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelink.operators.linking import DEFAULT_DISTANCE_M, DEFAULT_DURATION, link_pairs
from farelink.operators.report import gap_histogram

# Rows of sample used to find heavy-hitter candidates.
HEAVY_HITTER_SAMPLE_ROWS = 200_000


def approx_gap_quantiles(links: DataFrame) -> DataFrame:
    """One row: ``links`` and the p50, p90 and p99 of whole-second gaps (NULL with no links).

    ``links`` may be link events, which spares the pairs of trips. Ranks are
    read from the histogram of gaps, which has one row a second of the window.
    """
    gaps = gap_histogram(links)
    upto = gaps.select("gap_seconds", F.sum("links").over(Window.orderBy("gap_seconds")).alias("upto"), F.sum("links").over(Window.partitionBy()).alias("all"))
    return upto.agg(F.coalesce(F.max("all"), F.lit(0)).alias("links"),
                    *[F.min(F.when(F.col("upto") * 100 >= F.col("all") * n, F.col("gap_seconds"))).alias(f"p{n}") for n in (50, 90, 99)])


def approx_distinct_points(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact ``trips`` and approximate distinct pickup and dropoff points."""
    return trips.agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("pickup_lat", "pickup_lng"), rsd).alias("pickup_points"),
        F.approx_count_distinct(F.struct("dropoff_lat", "dropoff_lng"), rsd).alias("dropoff_points"),
    )


def top_pickup_points(trips: DataFrame, share: float = 0.01, sample_rows: int = HEAVY_HITTER_SAMPLE_ROWS,
                      seed: int = 17) -> DataFrame:
    """Exact pickup points holding at least ``share`` of all rows: lat, lng, pickups.

    Candidates are the points holding at least half of ``share`` in a
    Bernoulli sample of about ``sample_rows`` rows. At most 2 / share
    points can do that, which bounds the candidate table that is
    broadcast; each candidate is then counted exactly in one pass. With the
    default sample a point at ``share`` falls below half of it in the
    sample with probability far under one in a million.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    points = trips.select(F.col("pickup_lat").alias("lat"), F.col("pickup_lng").alias("lng"))
    total = points.count()
    if total == 0:
        return points.withColumn("pickups", F.lit(0).cast("bigint")).where(F.lit(False))
    fraction = min(1.0, sample_rows / total)
    sample = points.sample(False, fraction, seed) if fraction < 1.0 else points
    sampled = sample.count()
    floor = math.ceil(sampled * share / 2)
    candidates = (sample.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") >= F.lit(max(floor, 1))).select("lat", "lng"))
    # At most 2 / share rows: each holds at least share / 2 of the sample.
    counted = points.join(F.broadcast(candidates), ["lat", "lng"], "left_semi").groupBy("lat", "lng").agg(
        F.count(F.lit(1)).alias("pickups"))
    return counted.where(F.col("pickups") >= F.lit(math.ceil(total * share)))


def sampled_link_count(trips: DataFrame, fraction: float = 0.1, seed: int = 11,
                       duration=DEFAULT_DURATION, distance_m: float = DEFAULT_DISTANCE_M) -> DataFrame:
    """One row: ``estimate`` of the number of links, from a ``fraction`` sample of dropoffs, and ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    froms = trips.sample(False, fraction, seed) if fraction < 1 else trips
    links = link_pairs(froms, trips, duration, distance_m)
    return links.agg((F.count(F.lit(1)) / F.lit(fraction)).alias("estimate")).select(
        "estimate", F.lit(float(fraction)).alias("fraction"))

"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from farelink.operators import estimates, linking
from farelink.plans.trip_reports import clean_trip_table
from helpers import trip, trips_df


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return clean_trip_table(spark, os.path.join(data_root, "sf0.01")).cache()


def test_gap_quantiles_within_one_percent_of_rank(trips):
    links = linking.link_trips(trips)
    gaps = sorted(r[0] for r in links.select(linking.link_gap_seconds()).collect())
    row = estimates.approx_gap_quantiles(links).first()
    assert row.links == len(gaps)
    for n, got in [(50, row.p50), (90, row.p90), (99, row.p99)]:
        rank = math.ceil(n / 100 * len(gaps))
        slack = math.ceil(0.01 * len(gaps))
        lo, hi = gaps[max(rank - slack, 1) - 1], gaps[min(rank + slack, len(gaps)) - 1]
        assert lo <= got <= hi


def test_gap_quantiles_are_null_without_links(spark):
    row = estimates.approx_gap_quantiles(linking.link_trips(trips_df(spark, [trip(0, 1.0, 1.0, 10, 2.0, 2.0)]))).first()
    assert (row.links, row.p50, row.p90, row.p99) == (0, None, None, None)


def test_distinct_points_within_five_percent(trips):
    row = estimates.approx_distinct_points(trips).first()
    exact_pick = trips.select("pickup_lat", "pickup_lng").distinct().count()
    exact_drop = trips.select("dropoff_lat", "dropoff_lng").distinct().count()
    assert row.trips == trips.count()
    assert abs(row.pickup_points - exact_pick) <= 0.05 * exact_pick
    assert abs(row.dropoff_points - exact_drop) <= 0.05 * exact_drop


def test_top_pickup_points_finds_every_heavy_point(trips):
    total = trips.count()
    exact = {(r.pickup_lat, r.pickup_lng): r.n for r in
             trips.groupBy("pickup_lat", "pickup_lng").agg(F.count("*").alias("n")).collect()}
    got = {(r.lat, r.lng): r.pickups for r in estimates.top_pickup_points(trips, 0.01, sample_rows=2000).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    for p, n in got.items():
        assert exact[p] >= 0.005 * total
        assert abs(n - exact[p]) <= 0.005 * total


def test_sampled_link_count_is_close_and_full_fraction_is_exact(trips):
    exact = linking.link_trips(trips).count()
    assert estimates.sampled_link_count(trips, 1.0).first().estimate == exact
    row = estimates.sampled_link_count(trips, 0.5, seed=3).first()
    assert row.fraction == 0.5
    assert abs(row.estimate - exact) <= 0.25 * exact

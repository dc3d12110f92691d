"""The follow-on link join: boundaries, parameters, brute-force equality and plan shape."""

from __future__ import annotations

import math
import statistics
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelink.functions.geo import delta_degrees
from farelink.operators import linking, report
from helpers import bag, trip, trips_df

D = delta_degrees(20.0)
LAT, LNG = 40.75, -73.99


def _count(spark, rows, **kw):
    return linking.link_trips(trips_df(spark, rows), **kw).count()


def test_default_delta_value():
    assert D == pytest.approx(0.00017986432118374611, abs=1e-18)


def test_gap_zero_links_and_window_end_does_not(spark):
    a = trip(0, 0.5, 0.5, 100, LAT, LNG)
    at_zero = trip(100, LAT, LNG, 200, 10.0, 10.0)
    before_end = trip(159.999999, LAT, LNG, 300, 10.0, 10.0)
    at_end = trip(160, LAT, LNG, 300, 10.0, 10.0)
    before = trip(99.999999, LAT, LNG, 300, 10.0, 10.0)
    links = linking.link_trips(trips_df(spark, [a, at_zero, before_end, at_end, before]))
    got = {r.to_pickup_time for r in links.where("from_dropoff_lat = 40.75").collect()}
    assert got == {at_zero[0].replace(tzinfo=None), before_end[0].replace(tzinfo=None)}


def test_box_edges_are_included_and_square(spark):
    a = trip(0, 0.5, 0.5, 100, LAT, LNG)
    on_edge = trip(110, LAT + D, LNG - D, 200, 10.0, 10.0)
    outside = trip(110, LAT, LNG + D * 1.0001, 200, 10.0, 10.0)
    # About 23.7 m to the north-east links, while 16.8 m due east does not: the box is a square in degrees.
    corner = trip(110, LAT + 0.95 * D, LNG + 0.95 * D, 200, 10.0, 10.0)
    east = trip(110, LAT, LNG + 1.1 * D, 200, 10.0, 10.0)
    links = linking.link_trips(trips_df(spark, [a, on_edge, outside, corner, east])).collect()
    got = {(r.to_pickup_lat, r.to_pickup_lng) for r in links}
    assert got == {(on_edge[1], on_edge[2]), (corner[1], corner[2])}


def test_reversed_trip_links_to_itself_and_duplicates_multiply(spark):
    reversed_trip = trip(100, LAT, LNG, 90, LAT, LNG)
    assert _count(spark, [reversed_trip]) == 1
    b = trip(200, LAT, LNG, 300, 1.0, 1.0)
    a = trip(0, 0.5, 0.5, 180, LAT, LNG)
    assert _count(spark, [a, a, b, b]) == 4


def test_zero_duration_gives_no_links_and_bad_parameters_raise(spark):
    rows = [trip(0, 0.5, 0.5, 100, LAT, LNG), trip(100, LAT, LNG, 200, 1.0, 1.0)]
    df = trips_df(spark, rows)
    empty = linking.link_trips(df, duration=0)
    assert empty.count() == 0
    assert empty.columns == linking.link_trips(df).columns
    for bad in (dict(duration=-1), dict(duration=float("nan")), dict(distance_m=0), dict(distance_m=-5),
                dict(distance_m=float("nan")), dict(cell_factor=0)):
        with pytest.raises(ValueError):
            linking.link_trips(df, **bad)


def test_null_fields_never_link(spark):
    a = trip(0, 0.5, 0.5, 100, LAT, LNG)
    b = list(trip(110, LAT, LNG, 200, 1.0, 1.0))
    b[1] = None
    assert _count(spark, [a, tuple(b)]) == 0


def _brute(rows, window_s, distance_m):
    d = delta_degrees(distance_m)
    out = []
    for a in rows:
        for b in rows:
            gap = (b[0] - a[3]).total_seconds()
            if (0 <= gap < window_s and a[4] - d <= b[1] <= a[4] + d and a[5] - d <= b[2] <= a[5] + d):
                out.append(a + b)
    return out


_offsets = st.integers(min_value=-3, max_value=3)
_trip = st.tuples(st.integers(0, 400), _offsets, _offsets, st.integers(-5, 400), _offsets, _offsets)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_trip, min_size=1, max_size=30), st.sampled_from([1, 2, 4]), st.sampled_from([1, 3, 8]),
       st.sampled_from([30, 60]), st.sampled_from([5.0, 20.0]))
def test_bucketed_join_equals_brute_force(spark, specs, cell_factor, partitions, window_s, distance_m):
    step = delta_degrees(20.0) / 2
    rows = [trip(p, LAT + py * step, LNG + px * step, p + dd, LAT + dy * step, LNG + dx * step, 1, 1.0)
            for p, py, px, dd, dy, dx in specs]
    got = linking.link_trips(trips_df(spark, rows, partitions), duration=window_s, distance_m=distance_m,
                             cell_factor=cell_factor).collect()
    assert bag(got) == bag(_brute(rows, window_s, distance_m))


def test_few_small_windows_lie_in_several_cells(spark):
    def copies(window_s, distance_m):
        """Mean number of cells that a window touches."""
        window_us, delta = F.lit(window_s * 1_000_000).cast("bigint"), F.lit(delta_degrees(distance_m))
        bucket, side = linking.cell_size(window_us, delta)
        time, place = spark.range(1).select(window_us / bucket, 2 * delta / side).first()
        return (1 + time) * (1 + place) ** 2

    assert copies(60, 20.0) < 1.5
    assert copies(60, 1e-6) < 1.1
    # Larger cells would hold too many trips.
    assert copies(15, 2000.0) == pytest.approx(1.5**3)


def test_wider_tolerance_never_removes_links(spark):
    rows = [trip(i * 7, LAT + (i % 5) * D / 3, LNG - (i % 3) * D / 2, i * 7 + 20 + i % 40,
                 LAT + (i % 4) * D / 2, LNG - (i % 6) * D / 3) for i in range(60)]
    df = trips_df(spark, rows)
    narrow = bag(linking.link_trips(df, duration=30, distance_m=10.0).collect())
    wide = bag(linking.link_trips(df, duration=60, distance_m=20.0).collect())
    assert not (narrow - wide)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_link_plan_is_an_equi_join_without_python(spark):
    rows = [trip(0, 0.5, 0.5, 100, LAT, LNG), trip(100, LAT, LNG, 200, 1.0, 1.0)]
    plan = _plan(linking.link_trips(trips_df(spark, rows)))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "Python" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_link_distances_are_zero_for_equal_points_and_never_nan(spark):
    rows = [trip(0, 0.5, 0.5, 100, LAT, LNG), trip(100, LAT, LNG, 200, 1.0, 1.0),
            trip(110, LAT + D, LNG + D, 300, 1.0, 1.0)]
    out = linking.link_distances(linking.link_trips(trips_df(spark, rows))).collect()
    by_lat = {r.to_pickup_lat: r.distance_m for r in out}
    assert by_lat[LAT] == 0.0
    assert not any(math.isnan(v) for v in by_lat.values())
    assert 20.0 < by_lat[LAT + D] < 25.2


def test_gap_seconds_round_down(spark):
    rows = [trip(0, 0.5, 0.5, 100, LAT, LNG), trip(100.9, LAT, LNG, 200, 1.0, 1.0)]
    out = linking.link_gaps(linking.link_trips(trips_df(spark, rows))).collect()
    assert [(r.gap_seconds, r.gap) for r in out] == [(0, timedelta(seconds=0.9))]


def test_hot_cells_split_into_slices_give_the_same_links(spark):
    # Made-up stand: many pickups at one point in one minute, and dropoffs just before them.
    rows = [trip(100 + i % 50, LAT, LNG, 400 + i, 1.0 + i * 1e-3, 1.0) for i in range(120)]
    rows += [trip(0, 0.5, 0.5, 90 + i, LAT + (i % 3) * D / 4, LNG) for i in range(30)]
    df = trips_df(spark, rows, 4)
    plain = bag(linking.link_trips(df, max_cell_rows=None).collect())
    windows = linking.link_trips(df, max_cell_rows=10, hot_cell_sample=1.0)
    assert bag(windows.collect()) == plain
    assert plain == bag(_brute(rows, 60, 20.0))
    assert sum(plain.values()) > 1000


def test_hot_cells_are_split_on_both_sides(spark):
    # Made-up stand: 120 trips that start and end at one point in one minute.
    df = trips_df(spark, [trip(i % 50, LAT, LNG, i % 50, LAT, LNG, i) for i in range(120)])
    a = df.select(*[F.col(c).alias(f"from_{c}") for c in df.columns])
    b = df.select(*[F.col(c).alias(f"to_{c}") for c in df.columns])
    cell = {c: F.lit(0) for c in linking.CELL}
    windows, pickups = linking.slice_hot_cells(a.withColumns(cell), a.columns, b.withColumns(cell), b.columns,
                                                list(linking.CELL), 10, 1.0)
    for side in (windows, pickups):
        assert side.count() == 120 * 12
        largest = side.groupBy("_window_slice", "_pickup_slice").count().agg(F.max("count")).first()[0]
        assert largest < 40


def test_links_do_not_depend_on_exchange_reuse_or_partitioning(spark):
    rows = [trip(100 + i % 50, LAT, LNG, 100 + i % 40, LAT, LNG, i) for i in range(200)]
    want = bag(_brute(rows, 60, 20.0))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = trips_df(spark, rows).repartitionByRange(5, "dropoff_time")
        assert bag(linking.link_trips(df, max_cell_rows=5, hot_cell_sample=0.2).collect()) == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_link_events_count_every_pair_at_a_busy_stand(spark):
    # Made-up stand where many trips share their times.
    rows = [trip(100 + i % 5, LAT, LNG, 90 + i % 7, LAT + (i % 2) * D / 2, LNG, i) for i in range(150)]
    df = trips_df(spark, rows)
    links, events = linking.link_trips(df), linking.link_events(df)
    assert events.count() < 100 < links.count() == len(_brute(rows, 60, 20.0))
    assert bag(report.link_summary(df, events).collect()) == bag(report.link_summary(df, links).collect())
    gaps = [int((r[8] - r[3]).total_seconds()) for r in _brute(rows, 60, 20.0) if r[4:6] == r[9:11]]
    found = report.gap_stats(events).first()
    assert found.gap_count == len(gaps) and found.gap_mean == pytest.approx(statistics.fmean(gaps))
    assert found.gap_stddev == pytest.approx(statistics.pstdev(gaps))
    degrees = {(r.side, r.degree): r.trips for r in report.link_degree_histogram(df, events).collect()}
    assert sum(degree * n for (side, degree), n in degrees.items() if side == "in") == links.count()


def test_settings_within_others_are_read_from_their_links(spark, monkeypatch):
    rows = [trip(-600 + k, 40.7, -74.0, 7 * k, 40.7 + k % 5 * 1e-4, -74.0 + k % 3 * 1e-4) for k in range(40)]
    rows += [trip(9 * k, 40.7 + k % 4 * 1e-4, -74.0, 5000 + k, 40.0, -73.0) for k in range(40)]
    trips = trips_df(spark, rows)
    settings = [(60, 20.0), (30, 10.0), (300, 100.0), (15, 2000.0)]
    joined, join_settings = [], linking._join_settings
    monkeypatch.setattr(linking, "_join_settings", lambda froms, *a: joined.append(froms) or join_settings(froms, *a))
    found = linking.link_events_by_setting(trips, spark.createDataFrame(settings, "window_seconds long, distance_m double"))
    assert {tuple(r) for r in joined[0].select(*linking.SETTING).distinct().collect()} == {(300, 100.0), (15, 2000.0)}
    for window, distance in settings:
        want = linking.link_events(trips, window, distance)
        got = found.where((F.col("window_seconds") == window) & (F.col("distance_m") == distance)).select(*want.columns)
        assert bag(got.collect()) == bag(want.collect()) and not want.isEmpty()

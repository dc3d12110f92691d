"""Operators on a few made-up rows whose results are written out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelink.operators import linking, ranges, regions, report, trips as trip_ops
from farelink.schema import RAW_COLUMNS
from helpers import T0, at, raw_df, trip, trips_df

DELTA = 0.00017986432118374611
NAN = float("nan")


def _raw(n, pickup=0, dropoff=600, distance=1.5, start=(40.7, -73.9), end=(40.8, -73.8)):
    """A raw record that VendorID tells apart; times are seconds after noon."""
    values = dict.fromkeys(RAW_COLUMNS) | {
        "VendorID": n, "tpep_pickup_datetime": at(pickup), "tpep_dropoff_datetime": dropoff if dropoff is None else at(dropoff), "passenger_count": 2,
        "trip_distance": distance, "pickup_latitude": start[0], "pickup_longitude": start[1], "dropoff_latitude": end[0], "dropoff_longitude": end[1]}
    return tuple(values.values())


def _ids(df, column="VendorID"):
    return sorted(r[0] for r in df.select(column).collect())


def _after(*columns):
    """Times as seconds after noon."""
    return [((F.unix_micros(c) - int(T0.timestamp()) * 1_000_000) / 1_000_000).alias(c) for c in columns]


def test_cleaning_and_shape(spark):
    raw = raw_df(spark, [
        _raw(1), _raw(2, start=(0.0, -73.9)), _raw(3, start=(90.0, 180.0)), _raw(4, start=(90.1, -73.9)), _raw(5, start=(40.7, -180.5)),
        _raw(6, start=(None, 0.0)), _raw(7, distance=0.0), _raw(8, distance=NAN), _raw(9, dropoff=0), _raw(10, dropoff=-5),
        _raw(11, dropoff=None), _raw(12, end=(NAN, -73.8)), _raw(1)])
    assert _ids(trip_ops.valid_latitude(raw)) == [1, 1, 3, 5, 7, 8, 9, 10, 11, 12]
    assert _ids(trip_ops.valid_longitude(raw)) == [1, 1, 2, 3, 4, 7, 8, 9, 10, 11, 12]
    assert _ids(trip_ops.clean_trips(raw)) == [1, 1, 3, 8, 10]
    assert report.trip_count(trip_ops.trip_table(raw)).first().trips == 5
    shaped = trip_ops.to_trips(raw.where("VendorID = 3")).select(*_after("pickup_time", "dropoff_time"), "pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng", "passengers", "distance")
    assert tuple(shaped.first()) == (0.0, 600.0, 90.0, 180.0, 40.8, -73.8, 2, 1.5)
    broken = trip_ops.constraint_violations(raw.where("VendorID IN (2, 4, 5, 6, 12)"))
    assert sorted(r.rule for r in broken.collect()) == ["dropoff_latitude", "pickup_latitude", "pickup_latitude", "pickup_longitude"]


def test_windows_and_ranges(spark):
    trips = trips_df(spark, [trip(s, 40.0, -73.0, s + 3590, 41.0, -74.0, s) for s in (0, 10, 20, 20)])
    row = regions.search_windows(trips).where("passengers = 10").select(*_after("window_begin", "window_end"), "box_lower_lat", "box_upper_lat", "box_lower_lng", "box_upper_lng").first()
    assert tuple(row) == (3600.0, 3660.0, 41.0 - DELTA, 41.0 + DELTA, -74.0 - DELTA, -74.0 + DELTA)
    assert tuple(regions.with_interval(trips, 1.5).where("passengers = 0").select(*_after("interval_begin", "interval_end")).first()) == (3590.0, 3591.5)
    assert tuple(regions.with_box(trips).select("delta_deg", "box_lower_lat").first()) == (DELTA, 41.0 - DELTA)

    asked = {1: (0, 20), 2: (10, 10), 3: (20, 10), 4: (-5, 0), 5: (None, 20)}
    table = spark.createDataFrame([(k, *(None if s is None else at(s) for s in v)) for k, v in asked.items()], "range_id bigint, range_begin timestamp, range_end timestamp")

    def pairs(df):
        return sorted((r.range_id, r.passengers) for r in df.collect())

    closed = [(1, 0), (1, 10), (1, 20), (1, 20), (2, 10), (4, 0)]
    assert pairs(regions.within_interval(trips, table)) == [(1, 0), (1, 10)]
    assert pairs(ranges.candidate_pickups(trips, table)) == closed
    assert pairs(ranges.union_pickup_ranges(trips, [(1, at(0), at(20)), (2, at(10), at(10)), (4, at(-5), at(0))])) == closed
    assert _ids(ranges.pickup_range(trips, at(10), at(20)), "passengers") == [10, 20, 20]
    # Dropoffs at 12:59:50, 13:00:00 and twice 13:00:10.
    hours = ranges.window_envelopes(trips).select(*_after("dropoff_hour", "window_begin", "window_end"), "trips").collect()
    assert sorted(map(tuple, hours)) == [(0.0, 3590.0, 3650.0, 1), (3600.0, 3600.0, 3670.0, 2 + 1)]


def test_first_links(spark):
    # One dropoff at 100 s; pickups 0, 5 and 59 s later, the second half a box to the north.
    trips = trips_df(spark, [trip(0, 1.0, 1.0, 100, 40.0, -73.0, 1), trip(159, 40.0, -73.0, 900, 2.0, 2.0, 2), trip(105, 40.0 + DELTA / 2, -73.0, 900, 2.0, 2.0, 3),
                             trip(100, 40.0, -73.0, 900, 2.0, 2.0, 4), trip(160, 40.0, -73.0, 900, 2.0, 2.0, 5)])
    links = linking.link_trips(trips)
    assert _ids(linking.same_location_links(links), "to_passengers") == [2, 4]
    assert [(r.rank, r.to_passengers) for r in report.first_same_location_links(links).orderBy("rank").collect()] == [(1, 4), (2, 2)]
    first = report.first_link_diffs(links, 2).orderBy("rank").collect()
    assert [(r.rank, r.gap_seconds, round(r.distance_m)) for r in first] == [(1, 0, 0), (2, 5, 10)]

"""Taxis in use, nearest free taxis, pickup forecasts and the removal of copies, on made-up trips."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from farelink.operators import linking
from farelink.operators.demand import forecast_pickups
from farelink.operators.occupancy import taxis_in_use_by_hour
from farelink.operators.trips import trip_table
from farelink.plans.cleanup import changed_hours, remove_copies
from farelink.schema import EARTH_RADIUS_M, RAW_COLUMNS, TRIP_SOURCE
from helpers import T0, at, bag, raw_df, trip, trips_df

LAT, LNG = 40.75, -73.99


def test_taxis_in_use(spark):
    ride = lambda a, b, n=1: trip(a, LAT, LNG, b, LAT, LNG, n)
    rows = [
        ride(0, 600), ride(0, 600), ride(600, 900), ride(500, 700.5, 2),  # equal rows are one trip; one ends as the next begins
        ride(7000, 7200, 3), ride(7200, 7300, 4), ride(7100, 7200, 5),  # nobody is left over when the hour turns
        ride(20000, 40000, 6), ride(50, 40, 7), ride(60, 60, 8),  # one of several hours, a reversed and an empty one
    ]
    found = {(r.hour - T0.replace(tzinfo=None)) // timedelta(hours=1): (r.peak_trips, r.busy_seconds)
             for r in taxis_in_use_by_hour(trips_df(spark, rows)).collect()}
    whole = {h: (1, 3600.0) for h in range(6, 11)}
    assert found == {0: (2, 600 + 300 + 200.5), 1: (2, 300.0), 2: (1, 100.0), 5: (1, 1600.0), **whole, 11: (1, 400.0)}
    assert taxis_in_use_by_hour(trips_df(spark, [])).count() == 0


def _metres(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in point] for point in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def test_forecast_follows_the_hour_of_the_day(spark, tmp_path):
    """Five days of a made-up daily cycle, and one record of a wrong clock."""
    rows = [trip(3600 * h + i, LAT + i % 3, LNG, 3600 * h + i + 60, LAT, LNG) for h in range(120) for i in range(6 * (1 + h % 24 // 6))]
    rows.append(trip(-10**8, LAT, LNG, 0, LAT, LNG))
    boxes = spark.createDataFrame([(1, LAT - 0.5, LNG - 1, LAT + 0.5, LNG + 1), (2, LAT - 0.5, LNG - 1, LAT + 1.5, LNG + 1), (3, 0.0, 0.0, 1.0, 1.0),
                                   (4, LAT - 0.5, LNG - 1, LAT + 0.5, LNG + 1), (5, None, 0.0, 1.0, 1.0)],
                                  "box_id bigint, lower_lat double, lower_lng double, upper_lat double, upper_lng double")
    found = {(r.box_id, (r.hour - T0.replace(tzinfo=None)) // timedelta(hours=1)): (r.pickups, r.predicted_pickups)
             for r in forecast_pickups(trips_df(spark, rows), boxes, str(tmp_path / "work")).collect()}
    first, last = min(h for _, h in found), max(h for _, h in found)
    assert 90 < first < 100 and last == 119 and len(found) == 5 * (last - first + 1)
    for (box, h), (seen, predicted) in found.items():
        want = {1: 2, 2: 4, 4: 2}.get(box, 0) * (1 + h % 24 // 6)
        assert seen == want and predicted == pytest.approx(want, rel=0.1)
        assert box != 1 or predicted == found[4, h][1]
    assert forecast_pickups(trips_df(spark, []), boxes, str(tmp_path / "none")).count() == 0


def test_copies_go_from_both_tables_once(spark, tmp_path):
    """Made-up records: copies, records that differ only in their fare, unknown passengers, and a trip linked to itself."""
    def record(begin, end, fare, passengers=1):
        given = dict(zip(TRIP_SOURCE.values(), (at(begin), LAT, LNG, at(end), LAT, LNG, passengers, 1.0)), fare_amount=fare)
        return tuple(given.get(c) for c in RAW_COLUMNS)

    records = [record(0, 30, 5.0)] * 3 + [record(0, 30, 6.0), record(40, 80, 5.0, None), record(40, 80, 5.0, None), record(50, 90, 5.0),
               record(4000, 3990, 5.0), record(4000, 3990, 5.0), record(9000, 9100, 1.0)]
    raw = raw_df(spark, records)
    tables = lambda rows: (trip_table(rows), linking.link_table(linking.link_trips(trip_table(rows))))
    before, want = tables(raw), tables(raw.distinct())
    after = remove_copies(raw, *before, str(tmp_path / "first"))
    for got, expected in zip(after, want):
        assert bag(got.collect()) == bag(expected.collect())
    hours = {(r.hour - T0.replace(tzinfo=None)) // timedelta(hours=1): tuple(r)[1:] for r in changed_hours(before, after).collect()}
    assert hours == {0: (7, 4, before[1].where(F.col("to_pickup_time") < F.lit(at(3600))).count(), 4), 1: (2, 1, 4, 1)}
    assert changed_hours(after, remove_copies(raw, *after, str(tmp_path / "again"))).count() == 0

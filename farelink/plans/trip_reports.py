"""Named queries over the raw trip table in a folder of tables.

Each function takes a session and the folder holding ``taxi_trips`` (and
the small request tables) and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from farelink.operators import regions, trips as trip_ops
from farelink.operators.demand import forecast_pickups
from farelink.operators.flows import box_flows
from farelink.operators.nearest import nearest_free_taxis
from farelink.operators.occupancy import taxis_in_use_by_hour
from farelink.operators.ranges import pickup_range, window_envelopes
from farelink.operators.report import sort_trips, trip_count
from farelink.operators.rides import shared_rides
from farelink.sources.tables import read_table
from farelink.storage import run_dir


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip records."""
    return read_table(spark, folder, "taxi_trips")


def clean_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips in the eight-column trip shape."""
    return trip_ops.trip_table(raw_trips(spark, folder))


def valid_pickup_latitude(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a valid non-zero pickup latitude."""
    return trip_ops.valid_latitude(raw_trips(spark, folder))


def valid_pickup_longitude(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a valid non-zero pickup longitude."""
    return trip_ops.valid_longitude(raw_trips(spark, folder))


def clean_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows passing every cleaning rule, all 18 columns."""
    return trip_ops.clean_trips(raw_trips(spark, folder))


def reshaped_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row reshaped into the trip columns, no cleaning."""
    return trip_ops.to_trips(raw_trips(spark, folder))


def cleaned_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of clean trips."""
    return trip_count(clean_trip_table(spark, folder))


def invariant_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Broken invariants among trip points, search boxes and time ranges."""
    return trip_ops.constraint_violations(raw_trips(spark, folder), read_table(spark, folder, "search_boxes"),
                                          read_table(spark, folder, "time_ranges"))


def rejected_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rejected by each cleaning rule, rows passing, and all rows."""
    return trip_ops.invalid_row_counts(raw_trips(spark, folder))


def repeated_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records occurring more than once, with copies and cleanliness."""
    return trip_ops.duplicate_trip_report(raw_trips(spark, folder))


def trip_search_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips with their follow-on search interval and box (60 s, 20 m)."""
    return regions.search_windows(clean_trip_table(spark, folder))


def trips_with_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Every reshaped trip with its 60 s dropoff interval."""
    return regions.with_interval(reshaped_trips(spark, folder), 60)


def trips_with_box(spark: SparkSession, folder: str) -> DataFrame:
    """Every reshaped trip with its 20 m dropoff box."""
    return regions.with_box(reshaped_trips(spark, folder), 20.0)


def trips_within_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips paired with every half-open time range holding their pickup."""
    return regions.within_interval(clean_trip_table(spark, folder), read_table(spark, folder, "time_ranges"))


def trips_within_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips paired with every search box holding their pickup point."""
    return regions.within_box(clean_trip_table(spark, folder), read_table(spark, folder, "search_boxes"))


DEFAULT_RANGE = (datetime(2015, 1, 1, 6, 0, tzinfo=timezone.utc), datetime(2015, 1, 1, 7, 0, tzinfo=timezone.utc))


def trips_in_pickup_range(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips picked up between 06:00 and 07:00 UTC on 2015-01-01, both ends included."""
    return pickup_range(clean_trip_table(spark, folder), *DEFAULT_RANGE)


def trips_by_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips ranked in dropoff-time order."""
    return sort_trips(clean_trip_table(spark, folder), "dropoff")


def hourly_window_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Per dropoff hour: earliest window begin, latest window end, trips."""
    return window_envelopes(clean_trip_table(spark, folder), 60)


def shared_ride_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of trips that could have shared one taxi: started within 5 minutes and 200 m, ended within 200 m."""
    return shared_rides(clean_trip_table(spark, folder))


def box_trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and median duration from each search box to each other one."""
    return box_flows(clean_trip_table(spark, folder), read_table(spark, folder, "search_boxes"), run_dir(spark, "box_flows"))


def hourly_taxis_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: the most taxis carrying passengers at one instant, and for how long all of them did."""
    return taxis_in_use_by_hour(clean_trip_table(spark, folder))


def pickup_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups that each search box was forecast to see in the latest fifth of the trips, beside those it saw."""
    return forecast_pickups(clean_trip_table(spark, folder), read_table(spark, folder, "search_boxes"), run_dir(spark, "demand"))


def nearest_free_taxi(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with the taxi that had become free nearest to its pickup within the five minutes before."""
    return nearest_free_taxis(clean_trip_table(spark, folder), run_dir(spark, "nearest"))

"""Time-range selections of trips.

A closed range [begin, end] holds t when begin ≤ t ≤ end. Ranges with a
NULL bound or an end before the begin hold nothing; an empty range
(begin = end) holds exactly that instant.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.functions.timegap import in_closed
from farelink.operators.joins import time_in_ranges
from farelink.operators.regions import duration_micros
from farelink.operators.report import utc_hour_start


def pickup_range(trips: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Trips picked up in [begin, end], both ends included; empty when end < begin.

    A plain filter on the pickup time, which reaches the Parquet scan as a
    pushed range predicate.
    """
    return trips.where(in_closed(F.col("pickup_time"), F.lit(begin), F.lit(end)))


def candidate_pickups(trips: DataFrame, ranges: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each trip paired with every closed range holding its pickup time: ``range_id`` + trip columns.

    Overlapping ranges repeat the trip, and so do duplicate trips. Ranges
    are exploded into hour buckets and joined on the pickup's bucket.
    """
    pairs = time_in_ranges(trips, ranges, "pickup_time", closed=True, bucket_seconds=bucket_seconds)
    return pairs.select("range_id", *trips.columns)


def union_pickup_ranges(trips: DataFrame, ranges: DataFrame | Sequence[tuple[int, datetime, datetime]],
                        bucket_seconds: int = 3600) -> DataFrame:
    """Bag union of the trips picked up in each range, tagged with ``range_id``; duplicates stay.

    Given a handful of ranges as (id, begin, end) tuples the slices are
    filtered separately and unioned. Given a DataFrame of ranges the same
    bag is produced by one bucketed join, which scans the trips once
    however many ranges there are.
    """
    if isinstance(ranges, DataFrame):
        return candidate_pickups(trips, ranges, bucket_seconds)
    slices = [
        pickup_range(trips, begin, end).select(F.lit(range_id).cast("bigint").alias("range_id"), *trips.columns)
        for range_id, begin, end in ranges
    ]
    if not slices:
        return trips.where(F.lit(False)).select(F.lit(None).cast("bigint").alias("range_id"), *trips.columns)
    return reduce(DataFrame.unionByName, slices)


def window_envelopes(trips: DataFrame, duration: timedelta | int | float = 60) -> DataFrame:
    """Per UTC dropoff hour: earliest window begin, latest window end and the number of trips.

    Each trip's window is [dropoff_time, dropoff_time + duration).
    """
    micros = duration_micros(duration)
    return (
        trips.where(F.col("dropoff_time").isNotNull())
        .groupBy(utc_hour_start(F.col("dropoff_time")).alias("dropoff_hour"))
        .agg(
            F.min("dropoff_time").alias("window_begin"),
            F.max("dropoff_time").alias("_last"),
            F.count(F.lit(1)).alias("trips"),
        )
        .select(
            "dropoff_hour",
            "window_begin",
            F.timestamp_micros(F.unix_micros(F.col("_last")) + F.lit(micros)).alias("window_end"),
            "trips",
        )
    )

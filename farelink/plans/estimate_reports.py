"""Named approximate queries over the clean trips and their default links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelink.operators import estimates, linking
from farelink.plans.trip_reports import clean_trip_table


def gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Link count and the median, 90th and 99th percentile of whole-second gaps."""
    return estimates.approx_gap_quantiles(linking.link_events(clean_trip_table(spark, folder)))


def distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    """Exact clean trips and approximate distinct pickup and dropoff points."""
    return estimates.approx_distinct_points(clean_trip_table(spark, folder))


def top_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup points holding at least 1 % of clean pickups."""
    return estimates.top_pickup_points(clean_trip_table(spark, folder), 0.01)


def sampled_link_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of default links estimated from a 10 % sample of dropoffs."""
    return estimates.sampled_link_count(clean_trip_table(spark, folder), 0.1)

"""Named queries over the follow-on links of the trip table in a folder.

Links use the default tolerance, 60 s and 20 m, unless said otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelink.operators import linking, ranges, report, requests
from farelink.plans.trip_reports import clean_trip_table
from farelink.schema import LINK_COLUMNS
from farelink.sources.tables import read_table


def default_link_events(spark: SparkSession, folder: str) -> DataFrame:
    """The same links by event, for reports that count or average them."""
    return linking.link_events(clean_trip_table(spark, folder))


def default_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every follow-on link among clean trips (60 s, 20 m)."""
    return linking.link_trips(clean_trip_table(spark, folder)).select(*LINK_COLUMNS)


def same_location_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose dropoff and pickup points are exactly equal."""
    return linking.same_location_links(default_links(spark, folder))


def links_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Links with the gap as an interval and in whole seconds."""
    return linking.link_gaps(default_links(spark, folder))


def links_with_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Links with great-circle metres from dropoff to pickup."""
    return linking.link_distances(default_links(spark, folder))


def default_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of links and same-location links."""
    return report.link_counts(default_link_events(spark, folder))


def same_location_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Gap statistics of same-location links."""
    return report.gap_stats(default_link_events(spark, folder))


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship one-row summary of trips, links and same-location gaps."""
    trips = clean_trip_table(spark, folder)
    return report.link_summary(trips, linking.link_events(trips))


def first_same_location(spark: SparkSession, folder: str) -> DataFrame:
    """The first 200 same-location links in link order."""
    return report.first_same_location_links(default_links(spark, folder), 200)


def first_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Gap and distance of the first 100 links in link order."""
    return report.first_link_diffs(default_links(spark, folder), 100)


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Links and same-location links per whole-second gap."""
    return report.gap_histogram(default_link_events(spark, folder))


def gaps_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Link counts and gap statistics per 5 m of distance, to see whether near pickups follow sooner."""
    return report.gaps_by_distance_band(default_link_events(spark, folder))


def busiest_link_points(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 dropoff points with the most links leaving them."""
    return report.top_link_points(default_link_events(spark, folder), 20)


def distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance statistics over all links."""
    return report.link_distance_stats(default_link_events(spark, folder))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Out- and in-degree distribution of clean trips."""
    trips = clean_trip_table(spark, folder)
    return report.link_degree_histogram(trips, linking.link_events(trips))


def hourly_followon_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips followed by a link, per UTC hour of day of dropoff."""
    trips = clean_trip_table(spark, folder)
    return report.followon_rate_by_hour(trips, linking.link_events(trips))


def earliest_followon(spark: SparkSession, folder: str) -> DataFrame:
    """Per linked trip, its earliest follow-on pickup and number of candidates."""
    trips = clean_trip_table(spark, folder)
    return report.first_followon_pickup(trips, linking.link_events(trips))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: trips, links, same-location links and gap statistics."""
    trips = clean_trip_table(spark, folder)
    return report.daily_link_summary(trips, linking.link_events(trips))


def per_range_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested time range: pickups, links, same-location links and mean gap."""
    trips = clean_trip_table(spark, folder)
    return requests.range_link_summary(trips, linking.link_events(trips), read_table(spark, folder, "time_ranges"))


def per_box_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per search box: pickups and linked pickups inside it."""
    trips = clean_trip_table(spark, folder)
    return requests.box_pickup_counts(trips, linking.link_events(trips), read_table(spark, folder, "search_boxes"))


def per_tolerance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The link summary once per tolerance setting."""
    return requests.link_summary_by_tolerance(clean_trip_table(spark, folder),
                                              read_table(spark, folder, "link_tolerances"))


def range_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips paired with every closed time range holding their pickup."""
    return ranges.candidate_pickups(clean_trip_table(spark, folder), read_table(spark, folder, "time_ranges"))


def range_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the clean trips picked up in each requested range."""
    return ranges.union_pickup_ranges(clean_trip_table(spark, folder), read_table(spark, folder, "time_ranges"))


def pickup_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nearby pickups in each minute before and after a dropoff; those before cannot follow from it."""
    return linking.pickup_lags(clean_trip_table(spark, folder))

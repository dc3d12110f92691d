"""Named queries over the trip feed, run as a stream to completion.

Each query streams ``trip_feed`` from the folder through the feed job into
a new folder under the session's shared folder, stops when the input is
consumed, and returns its part of what the job wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.operators.report import utc_hour_start
from farelink.sources.tables import read_table, table_path
from farelink.storage import run_dir
from farelink.streaming import csv_files, feed


def run_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, find_links: bool = True) -> str:
    """Stream the folder's trip feed through the feed job; return the job's output folder."""
    out = run_dir(spark, "trip_feed")
    job = feed.FeedJob(out, boxes=read_table(spark, folder, "search_boxes"), find_links=find_links)
    source = feed.feed_stream(spark, table_path(folder, "trip_feed"), max_files_per_trigger)
    job.run(source, os.path.join(out, "_checkpoint")).awaitTermination()
    return out


def stream_trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips loaded from the feed, resends dropped, late and invalid records quarantined."""
    return feed.loaded_trips(spark, run_feed(spark, folder, find_links=False))


def stream_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrival of every distinct feed record."""
    return feed.first_arrivals(spark, run_feed(spark, folder, find_links=False))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows not loaded, with the reason."""
    return feed.quarantine(spark, run_feed(spark, folder, find_links=False))


def stream_link_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Links among the loaded feed trips, found as the trips arrive."""
    return feed.feed_links(spark, run_feed(spark, folder))


def stream_hourly_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Links per UTC hour of follow-on pickup, accumulated batch by batch."""
    return feed.hourly_link_counts(spark, run_feed(spark, folder))


def stream_link_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The running flagship summary over the feed."""
    return feed.link_summary(spark, run_feed(spark, folder))


def stream_pickup_stand_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded pickups per search box in tumbling 15-minute windows of pickup time."""
    return feed.stand_counts(spark, run_feed(spark, folder, find_links=False))


def feed_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of arrival: records, resends, late, NULL dropoffs and the largest lag.

    A batch report over the whole feed, one grouped aggregate after the
    resend marking.
    """
    classified = feed.classify_feed(read_table(spark, folder, "trip_feed"))
    lag = (F.unix_micros("received_at") - F.unix_micros("tpep_dropoff_datetime")) / F.lit(1_000_000.0)
    first = F.col("status") != "resend"
    return classified.groupBy(utc_hour_start(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~first).alias("resends"),
        F.count_if(F.col("status") == "late").alias("late"),
        F.count_if(F.col("tpep_dropoff_datetime").isNull()).alias("null_dropoff"),
        F.max(F.when(first, lag)).alias("max_lag_seconds"),
    )


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trip CSV lines as they land, each file once, into the raw table."""
    out = run_dir(spark, "csv_stream")
    job = csv_files.CsvIngestJob(out)
    job.run(csv_files.line_stream(spark, table_path(folder, "trip_csv_lines")),
            os.path.join(out, "_checkpoint")).awaitTermination()
    return csv_files.loaded_rows(spark, out)

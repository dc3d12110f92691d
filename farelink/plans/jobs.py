"""Batch jobs that write tables: the trip table, the link table, the date-partitioned
trip folder and the whole CSV-to-report job.

Every job writes into a fresh folder of its own under the session's shared
folder (``spark.checkpoint.dir``) and returns what it wrote, read back from
the files. A job that reuses an intermediate writes it once and reads it
back, which both avoids recomputing it and cuts the lineage, so a lost
executor never forces the link join to run again.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.functions.geo import check_distance
from farelink.operators import linking, report, requests, trips as trip_ops
from farelink.operators.regions import duration_micros
from farelink.operators.report import utc_date
from farelink.plans.trip_reports import clean_trip_table
from farelink.schema import RAW_COLUMNS, TRIP_COLUMNS
from farelink.sources import csv_lines
from farelink.sources.csv_paths import read_csv_files
from farelink.sources.tables import read_table
from farelink.storage import run_dir, write_parquet


def build_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw trip records and write the clean trip table."""
    out = run_dir(spark, "trip_table")
    return write_parquet(clean_trip_table(spark, folder), out)


def build_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Link every clean trip to the pickups following it (60 s, 20 m) and write the links.

    The clean trips are written first, so the self-join reads a compact
    eight-column table on both sides rather than parsing the raw table twice.
    """
    out = run_dir(spark, "link_table")
    trips = write_parquet(clean_trip_table(spark, folder), os.path.join(out, "trips"))
    return write_parquet(linking.link_table(linking.link_trips(trips)), os.path.join(out, "links"))


def export_trips_by_date(trips: DataFrame, target: str) -> DataFrame:
    """Write ``trips`` into ``target`` with one partition per UTC pickup date.

    Dynamic partition overwrite replaces only the dates present in
    ``trips`` and leaves every other date already in the folder alone, so
    rerunning the export with the same trips leaves the folder unchanged.
    Returns the rows now stored for the dates this run wrote.
    """
    dated = trips.select(utc_date(F.col("pickup_time")).alias("pickup_date"), *TRIP_COLUMNS)
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pickup_date").parquet(target))
    dates = dated.select("pickup_date").distinct()
    # A partitioned write of no rows leaves no folder to infer the date column from.
    stored = trips.sparkSession.read.schema(dated.schema).parquet(target)
    return stored.join(dates, "pickup_date", "left_semi").select("pickup_date", *TRIP_COLUMNS)


def export_trip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean trips to a new folder partitioned by UTC pickup date."""
    return export_trips_by_date(clean_trip_table(spark, folder), run_dir(spark, "trip_folder"))


def trip_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job over CSV files held as lines; malformed lines are dropped. Returns the summary."""
    return write_link_report(csv_lines.loaded_lines(read_table(spark, folder, "trip_csv_lines")))


def csv_link_report(spark: SparkSession, paths: str | list[str],
                    duration: timedelta | int | float = linking.DEFAULT_DURATION,
                    distance_m: float = linking.DEFAULT_DISTANCE_M) -> DataFrame:
    """The whole batch job over headered trip CSV files at ``paths``, for a chosen window and distance."""
    return write_link_report(_loaded_records(spark, paths), duration, distance_m)


def csv_link_reports(spark: SparkSession, paths: str | list[str], tolerances: DataFrame) -> DataFrame:
    """The whole batch job over CSV files at ``paths`` for each row of ``tolerances``; see ``write_link_reports``.

    Each file binds its columns by its own header. Malformed lines, and all
    lines of a file without a usable header, are dropped.
    """
    return write_link_reports(_loaded_records(spark, paths), tolerances)


def _loaded_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_csv_files(spark, paths).where(F.col("kind") == "loaded")


def write_link_report(raw: DataFrame, duration: timedelta | int | float = linking.DEFAULT_DURATION,
                      distance_m: float = linking.DEFAULT_DISTANCE_M) -> DataFrame:
    """``write_link_reports`` for one setting, which must be valid. Returns the summary row."""
    setting = raw.sparkSession.range(1).select(
        F.col("id").alias("tolerance_id"), F.lit(duration_micros(duration) / 1_000_000).alias("window_seconds"),
        F.lit(check_distance(distance_m)).alias("distance_m"))
    return write_link_reports(raw, setting).drop("tolerance_id", "valid")


def write_link_reports(raw: DataFrame, tolerances: DataFrame) -> DataFrame:
    """Raw trip records to clean trips, link events and, for each tolerance setting, three reports, each written once.

    ``tolerances`` has ``tolerance_id``, ``window_seconds`` and ``distance_m``.
    The reports are the summary, which is returned, the first 200
    same-location links, and the gap and distance of the first 100 links,
    both in link order. An invalid setting has ``valid = false`` and no
    figures. Links are counted by event, and only the trips that can hold
    the first links are paired.
    """
    out = run_dir(raw.sparkSession, "trip_link_report")
    trips = write_parquet(trip_ops.trip_table(raw.select(*RAW_COLUMNS)), os.path.join(out, "trips"))
    settings = requests.checked_tolerances(tolerances)
    events = write_parquet(requests.events_by_tolerance(trips, settings), os.path.join(out, "link_events"))
    ids = settings.where("valid").select("tolerance_id", *linking.SETTING)

    def first(n: int, at_one_point: bool) -> DataFrame:
        links = linking.first_links_by_setting(trips, events, report.link_order(events), n, at_one_point)
        return ids.join(links, list(linking.SETTING)).drop(*linking.SETTING)

    write_parquet(first(200, True), os.path.join(out, "first_same_location_links"))
    write_parquet(report.link_diffs(first(100, False), "tolerance_id", "rank"), os.path.join(out, "first_link_diffs"))
    rows = requests.summarize_tolerances(settings, events).crossJoin(report.trip_count(trips))
    return write_parquet(rows.select("tolerance_id", "valid", F.when(F.col("valid"), F.col("trips")).alias("trips"), *report.LINK_MEASURES),
                         os.path.join(out, "summary"))

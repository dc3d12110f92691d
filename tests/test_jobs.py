"""Jobs that write tables: trip folder export, trip and link tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from farelink.operators import linking
from farelink.plans import  jobs
from farelink.schema import RAW_COLUMNS
from farelink.storage import shared_dir
from helpers import trip, trips_df


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                out.setdefault(os.path.relpath(root, folder), 0)
                out[os.path.relpath(root, folder)] += 1
    return out


def test_export_replaces_only_the_dates_present_and_is_idempotent(spark):
    target = os.path.join(shared_dir(spark), f"export-{uuid.uuid4().hex}")
    day1 = [trip(0, 40.7, -73.9, 100, 40.71, -73.91), trip(3600, 40.7, -73.9, 3700, 40.71, -73.91)]
    day2 = [trip(86400, 40.7, -73.9, 86400 + 60, 40.71, -73.91)]
    jobs.export_trips_by_date(trips_df(spark, day1 + day2), target)
    first = _files(target)
    assert set(first) == {"pickup_date=2015-01-01", "pickup_date=2015-01-02"}

    again = jobs.export_trips_by_date(trips_df(spark, day1 + day2), target)
    assert again.count() == 3
    assert spark.read.parquet(target).count() == 3

    only_day2 = jobs.export_trips_by_date(trips_df(spark, day2 + day2), target)
    assert only_day2.count() == 2
    stored = spark.read.parquet(target)
    counts = {r.pickup_date: r.n for r in stored.groupBy("pickup_date").agg(F.count("*").alias("n")).collect()}
    assert counts == {dt.date(2015, 1, 1): 2, dt.date(2015, 1, 2): 2}


def test_link_table_has_gap_and_distance(spark):
    rows = [trip(0, 0.5, 0.5, 100, 40.75, -73.99), trip(130, 40.75, -73.99, 200, 1.0, 1.0)]
    table = linking.link_table(linking.link_trips(trips_df(spark, rows))).collect()
    assert [(r.gap_seconds, r.distance_m) for r in table] == [(30, 0.0)]


def test_csv_files_are_reported_with_a_chosen_tolerance(spark, tmp_path):
    # Made-up records: the second trip starts 90 s after, and about 33 m north of, the end of the first.
    def line(pickup, lat, dropoff, end):
        return f"1,2015-01-01 {pickup},2015-01-01 {dropoff},1,1.5,-73.99,{lat},1,N,-73.99,{end},1,5,0,0.5,0,0,5.5"

    head = ",".join(RAW_COLUMNS)
    (tmp_path / "a.csv").write_text(f"{head}\n{line('10:00:00', 40.7, '10:10:00', 40.75)}\n")
    (tmp_path / "b.csv").write_text(f"{head}\n{line('10:11:30', 40.7503, '10:20:00', 40.8)}\n{line('x', 0, 'y', 0)}\n")
    paths = [str(tmp_path / n) for n in ("a.csv", "b.csv")]
    found = [jobs.csv_link_report(spark, paths, *tolerance).first() for tolerance in ((), (120, 20.0), (120, 50.0))]
    assert [(r.trips, r.links) for r in found] == [(2, 0), (2, 0), (2, 1)]

"""Parsing trip CSV lines: header binding, skipped and quarantined lines, value parsing."""

from __future__ import annotations

import datetime as dt
import os

from farelink.schema import RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS)
GOOD = "1,2015-01-01 05:46:07,2015-01-01 05:50:00,2,1.5,-73.98,40.76,1,N,-73.97,40.75,1,7.5,0.5,0.5,1.0,0.0,9.5"


def _lines(spark, files):
    rows = [(fid, i + 1, text) for fid, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


def _by_line(df):
    return {(r.file_id, r.line_no): r for r in df.collect()}


def test_stream_loads_each_landed_file_once(spark, tmp_path):
    from farelink.streaming import csv_files

    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    checkpoint = str(tmp_path / "checkpoint")

    def land(name, files):
        _lines(spark, files).coalesce(1).write.parquet(str(tmp_path / "tmp" / name))
        part = next(p for p in os.listdir(tmp_path / "tmp" / name) if p.endswith(".parquet"))
        os.replace(tmp_path / "tmp" / name / part, landing / f"{name}.parquet")

    land("a", {0: [HEADER, GOOD, GOOD.replace("1,N,", "abc,N,")]})
    land("b", {1: [HEADER.lower(), GOOD, ""]})
    csv_files.CsvIngestJob(out).run(csv_files.line_stream(spark, str(landing)), checkpoint).awaitTermination()
    # The same file lands again under a new name, with a new file: only the new one loads.
    land("c", {1: [HEADER, GOOD, GOOD], 2: [HEADER, GOOD]})
    csv_files.CsvIngestJob(out).run(csv_files.line_stream(spark, str(landing)), checkpoint).awaitTermination()
    rows = sorted((r.file_id, r.line_no) for r in csv_files.loaded_rows(spark, out).collect())
    assert rows == [(0, 2), (1, 2), (2, 2)]
    assert [(r.file_id, r.line_no, r.reason) for r in csv_files.quarantined(spark, out).collect()] == [
        (0, 3, "bad_value")]


def test_read_trip_csv_round_trips_the_raw_table(spark, small_dir, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    from farelink.sources.csv_reader import read_trip_csv
    from farelink.sources.tables import read_table
    from helpers import bag

    raw = read_table(spark, small_dir, "taxi_trips")
    # NaN distances are written as "NaN" and read back as NaN.
    (raw.write.option("header", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timeZone", "UTC").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(str(tmp_path / "csv")))
    back = read_trip_csv(spark, str(tmp_path / "csv"))
    assert back.columns == list(RAW_COLUMNS)
    want = raw.select(*[F.date_trunc("second", c).alias(c) if "datetime" in c else F.col(c) for c in RAW_COLUMNS])
    assert bag(back.collect()) == bag(want.collect())

    swapped = tmp_path / "swapped.csv"
    header = HEADER.replace("pickup_longitude,pickup_latitude", "pickup_latitude,pickup_longitude")
    swapped.write_text(header + "\n" + GOOD + "\n")
    with pytest.raises(Exception):
        read_trip_csv(spark, str(swapped)).collect()

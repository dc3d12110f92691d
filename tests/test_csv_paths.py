"""The link job over CSV files at given paths. All records are made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from farelink.plans import jobs
from farelink.schema import RAW_COLUMNS
from farelink.sources.csv_paths import read_csv_files

SWAPPED = {"pickup_longitude": "pickup_latitude", "pickup_latitude": "pickup_longitude"}


def _line(names, pickup, lat, dropoff, end_lat):
    values = dict.fromkeys(RAW_COLUMNS, "1") | {
        "tpep_pickup_datetime": f"2015-01-01 {pickup}", "tpep_dropoff_datetime": f"2015-01-01T{dropoff}", "store_and_fwd_flag": '"N"',
        "pickup_longitude": "-73.99", "dropoff_longitude": "-73.99", "pickup_latitude": str(lat), "dropoff_latitude": str(end_lat)}
    return ",".join(values[n] for n in names)


def test_files_bind_by_their_own_header_wherever_they_are_split(spark, tmp_path):
    names = [SWAPPED.get(n, n) for n in RAW_COLUMNS]
    body = [_line(names, f"10:{i:02}:00", 40.7, f"11:{i:02}:00", 40.8) for i in range(60)]
    files = {
        "plain": [",".join(RAW_COLUMNS), _line(RAW_COLUMNS, "11:00:30", 40.8, "12:00:00", 40.7), "", "1,2,3"],
        "swapped": [" , ".join(names).upper(), *body, _line(names, "x", 1, "y", 2)],
        "returns": ["\ufeff" + ",".join(RAW_COLUMNS) + "\r", _line(RAW_COLUMNS, "11:01:10", 40.8001, "12:00:00", 40.7) + "\r"],
        "no_header": [_line(RAW_COLUMNS, "11:02:10", 40.8, "12:00:00", 40.7)] * 2,
        "blank_first": ["", ",".join(RAW_COLUMNS), _line(RAW_COLUMNS, "11:02:10", 40.8, "12:00:00", 40.7)],
        "empty": [],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes("\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        lines = read_csv_files(spark, str(tmp_path / "*.csv"))
        found = {(r.file, r.kind): r.n for r in lines.groupBy(F.regexp_extract("file_id", r"(\w+)\.csv$", 1).alias("file"), "kind")
                 .agg(F.count("*").alias("n")).collect()}
        assert lines.rdd.getNumPartitions() > 6
        longitudes = [r[0] for r in lines.where("kind = 'loaded'").select("pickup_longitude").distinct().collect()]
        one = jobs.csv_link_report(spark, [str(tmp_path / "*.csv")]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {("plain", "header"): 1, ("plain", "loaded"): 1, ("plain", "empty"): 1, ("plain", "quarantined"): 1,
                     ("swapped", "header"): 1, ("swapped", "loaded"): 60, ("swapped", "quarantined"): 1,
                     ("returns", "header"): 1, ("returns", "loaded"): 1, ("no_header", "header"): 2,
                     ("blank_first", "empty"): 1, ("blank_first", "header"): 1, ("blank_first", "quarantined"): 1}
    assert longitudes == [-73.99]
    # 11:00:30 follows the dropoff of 11:00 at the same point; 11:01:10 that of 11:01, 11 m away.
    assert [tuple(r) for r in one] == [(62, 2, 1, 1, 30.0, 0.0, 30, 30)]


def _links(trips, window, metres):
    delta = math.degrees(metres / 6371000)
    pairs = [(b[0], a[1], a, b) for a in trips for b in trips
             if 0 <= b[0] - a[1] < window and a[3] - delta <= b[2] <= a[3] + delta]
    return sorted(pairs, key=lambda p: (p[0], p[1], p[3][3], p[2][0], p[2][2]))


def test_every_setting_has_its_own_reports(spark, tmp_path):
    rng = random.Random(5)
    trips = [(rng.randrange(0, 3000), rng.randrange(3000, 3600), rng.choice([40.7, 40.7001, 40.701]), rng.choice([40.7, 40.8])) for _ in range(60)]
    trips += [(b, b + 700, 40.8, 40.7) for _, b, _, _ in trips[:40]] + trips[:3]

    def clock(s):
        return f"{10 + s // 3600}:{s // 60 % 60:02}:{s % 60:02}"

    text = [",".join(RAW_COLUMNS)] + [_line(RAW_COLUMNS, clock(a), lat, clock(b), end) for a, b, lat, end in trips]
    (tmp_path / "trips.csv").write_text("\n".join(text))
    settings = {1: (60, 20.0), 2: (600, 150.0), 3: (0, 20.0), 4: (-1, 20.0), 5: (60, float("nan")), 6: (None, 5.0), 7: (60, 20.0),
                8: (10**13, 1e12)}
    table = spark.createDataFrame([(k, *v) for k, v in settings.items()], "tolerance_id bigint, window_seconds bigint, distance_m double")
    rows = {r.tolerance_id: r for r in jobs.csv_link_reports(spark, str(tmp_path / "trips.csv"), table).collect()}
    for k in (1, 2, 3, 7, 8):
        found = _links(trips, *settings[k])
        gaps = [b[0] - a[1] for _, _, a, b in found if a[3] == b[2]]
        assert (rows[k].valid, rows[k].trips, rows[k].links, rows[k].same_location_links) == (True, len(trips), len(found), len(gaps))
        assert (rows[k].gap_max, rows[k].gap_min) == ((max(gaps), min(gaps)) if gaps else (None, None))
    assert all(tuple(rows[k])[1:] == (False, *[None] * 8) for k in (4, 5, 6))

"""Gaps and links across clock changes, with Python and the session in a zone that has them."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from farelink.operators import linking
from farelink.schema import TRIP_SCHEMA
from farelink.storage import write_parquet

ZONE = "America/New_York"
# New York clocks went forward at 07:00 UTC and back at 06:00 UTC.
FORWARD = dt.datetime(2015, 3, 8, 7, tzinfo=dt.timezone.utc)
BACK = dt.datetime(2015, 11, 1, 6, tzinfo=dt.timezone.utc)


@pytest.fixture
def new_york(spark, monkeypatch):
    before = spark.conf.get("spark.sql.session.timeZone")
    monkeypatch.setenv("TZ", ZONE)
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", ZONE)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)
    monkeypatch.undo()
    time.tzset()


def _pair(spark, change: dt.datetime):
    """Two made-up trips: the second starts 20 s after the first ends, 10 s before and after the change."""
    s = dt.timedelta(seconds=1)
    first = (change - 600 * s, 0.5, 0.5, change - 10 * s, 40.7, -73.9, 1, 1.0)
    second = (change + 10 * s, 40.7, -73.9, change + 600 * s, 10.0, 10.0, 1, 1.0)
    return [spark.createDataFrame([t], TRIP_SCHEMA) for t in (first, second)]


@pytest.mark.parametrize("change", [FORWARD, BACK])
def test_gap_is_real_time(new_york, change):
    first, second = _pair(new_york, change)
    row = linking.link_gaps(linking.link_trips(first.union(second))).select("gap", "gap_seconds").first()
    assert row.gap == dt.timedelta(seconds=20) and row.gap_seconds == 20


@pytest.mark.parametrize("change", [FORWARD, BACK, BACK + dt.timedelta(minutes=30)])
def test_new_trips_find_old_ones(new_york, change):
    first, second = _pair(new_york, change)
    assert linking.links_touching(second, first).count() == 1
    assert linking.links_touching(first, second).count() == 1


def test_writes_of_no_rows_are_read_back(spark, tmp_path):
    empty = spark.createDataFrame([], "day string, n int")
    back = write_parquet(empty, str(tmp_path / "a"), ("day",))
    assert back.count() == 0 and set(back.columns) == {"day", "n"}

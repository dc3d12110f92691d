"""Small helpers for building trips and comparing results in tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from farelink.schema import RAW_SCHEMA, TRIP_SCHEMA

T0 = dt.datetime(2015, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """T0 plus ``seconds``."""
    return T0 + dt.timedelta(seconds=seconds)


def trip(pickup_s, pickup_lat, pickup_lng, dropoff_s, dropoff_lat, dropoff_lng, passengers=1, distance=1.0):
    """One row in the trip shape, times as seconds after T0."""
    return (at(pickup_s), pickup_lat, pickup_lng, at(dropoff_s), dropoff_lat, dropoff_lng, passengers, distance)


def trips_df(spark, rows, partitions: int | None = None):
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    return df.repartition(partitions) if partitions else df


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _norm(v, places=6):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    return v


def bag(rows, places=6) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(x, places) for x in r) for r in rows)

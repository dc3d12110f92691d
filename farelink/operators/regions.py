"""Search regions around a dropoff: a half-open time interval and a square box.

A follow-on pickup for trip a is searched in [a.dropoff_time,
a.dropoff_time + duration) and in the square a.dropoff ± δ degrees on
both axes. Boxes are neither clipped at the poles nor wrapped at ±180°.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.functions.geo import delta_degrees
from farelink.operators.joins import point_in_boxes, time_in_ranges


def duration_micros(duration: timedelta | int | float) -> int:
    """A duration (timedelta or seconds) in whole microseconds; negative is an error."""
    if duration is None:
        raise ValueError("duration must be given")
    if isinstance(duration, timedelta):
        micros = duration // timedelta(microseconds=1)
    else:
        seconds = float(duration)
        if seconds != seconds:
            raise ValueError("duration must be a number of seconds, got NaN")
        micros = round(seconds * 1_000_000)
    if micros < 0:
        raise ValueError(f"duration must be >= 0, got {duration!r}")
    return int(micros)


def _plus_micros(t, micros: int):
    return F.timestamp_micros(F.unix_micros(t) + F.lit(micros))


def with_interval(trips: DataFrame, duration: timedelta | int | float = 60,
                  time_column: str = "dropoff_time") -> DataFrame:
    """Add ``interval_begin = t`` and ``interval_end = t + duration`` (half-open)."""
    micros = duration_micros(duration)
    t = F.col(time_column)
    return trips.withColumns({
        "interval_begin": t,
        "interval_end": _plus_micros(t, micros),
    })


def with_box(trips: DataFrame, distance_m: float = 20.0, lat_column: str = "dropoff_lat",
             lng_column: str = "dropoff_lng") -> DataFrame:
    """Add δ (``delta_deg``) and the square box point ± δ around every row's point."""
    delta = delta_degrees(distance_m)
    lat, lng = F.col(lat_column), F.col(lng_column)
    return trips.withColumns({
        "delta_deg": F.lit(delta),
        "box_lower_lat": lat - F.lit(delta),
        "box_lower_lng": lng - F.lit(delta),
        "box_upper_lat": lat + F.lit(delta),
        "box_upper_lng": lng + F.lit(delta),
    })


def search_windows(trips: DataFrame, duration: timedelta | int | float = 60,
                   distance_m: float = 20.0) -> DataFrame:
    """Add the follow-on search window to every trip: interval and box at its dropoff."""
    micros = duration_micros(duration)
    delta = delta_degrees(distance_m)
    lat, lng, t = F.col("dropoff_lat"), F.col("dropoff_lng"), F.col("dropoff_time")
    return trips.withColumns({
        "window_begin": t,
        "window_end": _plus_micros(t, micros),
        "box_lower_lat": lat - F.lit(delta),
        "box_upper_lat": lat + F.lit(delta),
        "box_lower_lng": lng - F.lit(delta),
        "box_upper_lng": lng + F.lit(delta),
    })


def within_interval(trips: DataFrame, ranges: DataFrame, time_column: str = "pickup_time",
                    bucket_seconds: int = 3600) -> DataFrame:
    """Pair each trip with every range whose half-open interval holds its time.

    Ranges with a NULL bound, an end before the begin, or no length match
    nothing. Output: ``range_id`` then the trip columns.
    """
    pairs = time_in_ranges(trips, ranges, time_column, closed=False, bucket_seconds=bucket_seconds)
    return pairs.select("range_id", *[c for c in trips.columns])


def within_box(trips: DataFrame, boxes: DataFrame, lat_column: str = "pickup_lat",
               lng_column: str = "pickup_lng") -> DataFrame:
    """Pair each trip with every box holding its point, edges included.

    Boxes are taken as given: swapped or NULL corners contain nothing.
    Output: ``box_id`` then the trip columns.
    """
    pairs = point_in_boxes(trips, boxes, lat_column, lng_column)
    return pairs.select("box_id", *[c for c in trips.columns])


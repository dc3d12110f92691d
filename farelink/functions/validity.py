"""Validity rules for raw trip records.

A coordinate is valid when it is non-zero and inside its range. A NULL
or NaN coordinate fails: Spark orders NaN above every number, so the range
test rejects it. Distance must be > 0; NaN passes for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_latitude_expr(c: Column) -> Column:
    """Non-zero latitude in [-90, 90]; NULL and NaN are false."""
    return F.coalesce((c != 0) & c.between(-90.0, 90.0), F.lit(False))


def valid_longitude_expr(c: Column) -> Column:
    """Non-zero longitude in [-180, 180]; NULL and NaN are false."""
    return F.coalesce((c != 0) & c.between(-180.0, 180.0), F.lit(False))


def positive_distance_expr(c: Column) -> Column:
    """Distance > 0, where NaN counts as above every number; NULL is false."""
    return F.coalesce(c > 0, F.lit(False))


def distinct_times_expr(pickup: Column, dropoff: Column) -> Column:
    """Pickup and dropoff times both present and different."""
    return F.coalesce(pickup != dropoff, F.lit(False))


def clean_condition(
    pickup_time: str = "tpep_pickup_datetime",
    dropoff_time: str = "tpep_dropoff_datetime",
    distance: str = "trip_distance",
    pickup_lat: str = "pickup_latitude",
    pickup_lng: str = "pickup_longitude",
    dropoff_lat: str = "dropoff_latitude",
    dropoff_lng: str = "dropoff_longitude",
) -> Column:
    """The full cleaning rule over seven columns, named as in the raw table by default."""
    return (
        positive_distance_expr(F.col(distance))
        & distinct_times_expr(F.col(pickup_time), F.col(dropoff_time))
        & valid_latitude_expr(F.col(pickup_lat))
        & valid_latitude_expr(F.col(dropoff_lat))
        & valid_longitude_expr(F.col(pickup_lng))
        & valid_longitude_expr(F.col(dropoff_lng))
    )


def latitude_filter(c: Column) -> Column:
    """``valid_latitude_expr`` for filters: NULL instead of false, and pushable to Parquet.

    Row-group statistics ignore NaN, but a NaN latitude fails the range
    anyway, so skipping a row group on these bounds never drops a valid row.
    """
    return (c != 0) & (c >= -90.0) & (c <= 90.0)


def longitude_filter(c: Column) -> Column:
    """``valid_longitude_expr`` for filters: NULL instead of false, and pushable to Parquet."""
    return (c != 0) & (c >= -180.0) & (c <= 180.0)


def clean_filter(
    pickup_time: str = "tpep_pickup_datetime",
    dropoff_time: str = "tpep_dropoff_datetime",
    distance: str = "trip_distance",
    pickup_lat: str = "pickup_latitude",
    pickup_lng: str = "pickup_longitude",
    dropoff_lat: str = "dropoff_latitude",
    dropoff_lng: str = "dropoff_longitude",
) -> Column:
    """``clean_condition`` for ``where``: the coordinate bounds reach the Parquet scan.

    The distance rule is not pushed: NaN passes it, and statistics that
    ignore NaN could otherwise skip a row group holding only NaN distances.
    """
    return (
        positive_distance_expr(F.col(distance))
        & distinct_times_expr(F.col(pickup_time), F.col(dropoff_time))
        & latitude_filter(F.col(pickup_lat))
        & latitude_filter(F.col(dropoff_lat))
        & longitude_filter(F.col(pickup_lng))
        & longitude_filter(F.col(dropoff_lng))
    )


# Each cleaning rule on its own, by name, over raw column names.
def rule_failures() -> dict[str, Column]:
    """Per rule, a boolean that is true when the rule rejects the row."""
    return {
        "distance": ~positive_distance_expr(F.col("trip_distance")),
        "same_time": ~distinct_times_expr(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")),
        "pickup_latitude": ~valid_latitude_expr(F.col("pickup_latitude")),
        "pickup_longitude": ~valid_longitude_expr(F.col("pickup_longitude")),
        "dropoff_latitude": ~valid_latitude_expr(F.col("dropoff_latitude")),
        "dropoff_longitude": ~valid_longitude_expr(F.col("dropoff_longitude")),
    }

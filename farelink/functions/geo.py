"""Distance and box expressions.

A distance tolerance in metres becomes one angle δ in degrees, used on
both axes: the search area is a square in degrees, not a circle. Reported
distances use the spherical law of cosines on a sphere of mean Earth
radius.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelink.schema import EARTH_RADIUS_M


def check_distance(distance_m: float) -> float:
    """Return the tolerance as a float, or raise if it is not a positive number."""
    if distance_m is None:
        raise ValueError("distance tolerance must be a positive number, got None")
    value = float(distance_m)
    if math.isnan(value) or value <= 0:
        raise ValueError(f"distance tolerance must be > 0 metres, got {distance_m!r}")
    return value


def delta_degrees(distance_m: float) -> float:
    """Angle in degrees subtended by ``distance_m`` metres on the Earth's surface.

    Computed once on the driver with ``math.degrees`` so that every plan and
    every test compares against the very same double.
    """
    return math.degrees(check_distance(distance_m) / EARTH_RADIUS_M)


def in_box(lat: Column, lng: Column, lower_lat: Column, lower_lng: Column,
           upper_lat: Column, upper_lng: Column) -> Column:
    """True when the point lies in the closed box; NULL anywhere gives NULL (no match)."""
    return (lat >= lower_lat) & (lat <= upper_lat) & (lng >= lower_lng) & (lng <= upper_lng)


def great_circle_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle metres by the spherical law of cosines.

    The cosine argument is clamped to [-1, 1], so rounding never yields NaN,
    and equal points give exactly 0. A NULL coordinate gives NULL.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dlam = F.radians(F.abs(lng1 - lng2))
    x = F.sin(phi1) * F.sin(phi2) + F.cos(phi1) * F.cos(phi2) * F.cos(dlam)
    clamped = F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)
    return (
        F.when((lat1 == lat2) & (lng1 == lng2), F.lit(0.0))
        .otherwise(F.lit(EARTH_RADIUS_M) * F.acos(clamped))
    )

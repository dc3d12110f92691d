"""Column expressions: geometry, time gaps and validity rules."""

from farelink.functions.geo import delta_degrees, great_circle_m, in_box
from farelink.functions.timegap import gap_interval, gap_seconds, in_half_open, in_closed
from farelink.functions.validity import (
    clean_condition,
    valid_latitude_expr,
    valid_longitude_expr,
)

__all__ = [
    "clean_condition",
    "delta_degrees",
    "gap_interval",
    "gap_seconds",
    "great_circle_m",
    "in_box",
    "in_closed",
    "in_half_open",
    "valid_latitude_expr",
    "valid_longitude_expr",
]

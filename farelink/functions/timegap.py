"""Time interval expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gap_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down.

    Works on microseconds so that 0.9 s → 1.1 s gives 0, not 1.
    """
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")


def gap_interval(start: Column, end: Column) -> Column:
    """The time from ``start`` to ``end`` as a day-to-second interval with microseconds.

    Subtracting timestamps would follow the wall clock of the session's zone
    and be an hour off across a clock change.
    """
    seconds = (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(20, 0)") / F.lit(1_000_000)
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18, 6)"))


def in_half_open(t: Column, begin: Column, end: Column) -> Column:
    """``begin <= t < end``; empty when end <= begin."""
    return (t >= begin) & (t < end)


def in_closed(t: Column, begin: Column, end: Column) -> Column:
    """``begin <= t <= end``; empty when end < begin."""
    return (t >= begin) & (t <= end)

"""Trips that could have shared one vehicle: close at both ends and started within minutes.

The self-join is planned like the follow-on link: every trip lies in one cell
of a grid over the pickup time and both points, and searches the cells that
the trips after it could lie in. Cells of five dimensions keep trips apart
that start at the same busy stand but go to different places.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.functions.geo import delta_degrees
from farelink.operators.linking import HOT_CELL_ROWS, HOT_CELL_SAMPLE, slice_hot_cells
from farelink.operators.regions import duration_micros
from farelink.operators.report import trip_order
from farelink.schema import TRIP_COLUMNS

POINTS = ("pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng")


def shared_rides(trips: DataFrame, duration: timedelta | int | float = timedelta(minutes=5), distance_m: float = 200.0,
                 cell_factor: int = 2, max_cell_rows: int = HOT_CELL_ROWS, hot_cell_sample: float = HOT_CELL_SAMPLE) -> DataFrame:
    """Pairs of different trips whose pickups are less than ``duration`` apart and whose ends lie in each other's boxes.

    Equal rows of ``trips`` are one trip. ``first_*`` is the trip that comes
    first when trips are sorted by pickup, ``second_*`` the other, so each
    pair is found once. A zero duration gives no pairs.
    """
    window, delta = duration_micros(duration), delta_degrees(distance_m)
    bucket, side = max(window, 1) * cell_factor, 2 * delta * cell_factor
    trips = trips.select(*TRIP_COLUMNS).distinct()
    first, second = (trips.select(*[F.col(c).alias(f"{end}_{c}") for c in TRIP_COLUMNS]) for end in ("first", "second"))
    us = F.unix_micros("first_pickup_time")
    searching = (first.where(F.lit(window > 0))
                 .withColumn("_t", F.explode(F.sequence(F.floor(us / F.lit(bucket)), F.floor((us + F.lit(window - 1)) / F.lit(bucket))))))
    for c in POINTS:
        point = F.col(f"first_{c}")
        searching = searching.withColumn(f"_{c}", F.explode(F.sequence(F.floor((point - delta) / side), F.floor((point + delta) / side))))
    lying = second.withColumns({"_t": F.floor(F.unix_micros("second_pickup_time") / F.lit(bucket)),
                                **{f"_{c}": F.floor(F.col(f"second_{c}") / side) for c in POINTS}})
    cell = ["_t", *[f"_{c}" for c in POINTS]]
    searching, lying = slice_hot_cells(searching, first.columns, lying, second.columns, cell, max_cell_rows, hot_cell_sample)
    close = F.unix_micros("second_pickup_time") < us + F.lit(window)
    for c in POINTS:
        close = close & F.col(f"second_{c}").between(F.col(f"first_{c}") - delta, F.col(f"first_{c}") + delta)
    # Structs compare field by field, NULL first and NaN last.
    before = F.struct(*trip_order("pickup", "first_")) < F.struct(*trip_order("pickup", "second_"))
    return (searching.join(lying, [*cell, "_window_slice", "_pickup_slice"]).where(close & before)
            .select(*first.columns, *second.columns))

"""Range joins expressed as equi-joins.

Spark plans a bare inequality join as a nested loop. These helpers give
each side a bucket key so that the join becomes a hash join on the key
plus an exact residual predicate. The side holding the ranges or boxes is
broadcast only after its row count has been checked against a bound;
beyond the bound both sides are shuffled on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a user-supplied lookup side may have to be broadcast.
BROADCAST_ROWS = 200_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven to be within ``max_rows``."""
    return F.broadcast(df) if fits(df, max_rows) else df


def time_in_ranges(points: DataFrame, ranges: DataFrame, time_column: str, closed: bool,
                   bucket_seconds: int = 3600, max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Pair rows of ``points`` with every range of ``ranges`` holding their time.

    ``ranges`` has ``range_id``, ``range_begin`` and ``range_end``. With
    ``closed`` the test is begin ≤ t ≤ end, else begin ≤ t < end. A range
    with a NULL bound or an end before its begin holds nothing.

    Each range is exploded into the time buckets it touches; each point
    has exactly one bucket, so a pair is found once and only once.
    """
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be > 0")
    width = F.lit(bucket_seconds * 1_000_000)
    begin_us = F.unix_micros(F.col("range_begin"))
    end_us = F.unix_micros(F.col("range_end"))
    last_us = end_us if closed else end_us - 1
    valid = (end_us >= begin_us) if closed else (end_us > begin_us)
    exploded = (
        ranges.where(valid)
        .select(
            F.col("range_id"),
            F.col("range_begin").alias("_range_begin"),
            F.col("range_end").alias("_range_end"),
            F.explode(F.sequence(F.floor(begin_us / width), F.floor(last_us / width))).alias("_bucket"),
        )
    )
    exploded = maybe_broadcast(exploded, max_broadcast_rows)
    t = F.col(time_column)
    keyed = points.withColumn("_point_bucket", F.floor(F.unix_micros(t) / width))
    upper = (t <= F.col("_range_end")) if closed else (t < F.col("_range_end"))
    return (
        keyed.join(exploded, (F.col("_point_bucket") == F.col("_bucket"))
                   & (t >= F.col("_range_begin")) & upper, "inner")
        .drop("_point_bucket", "_bucket", "_range_begin", "_range_end")
    )


# Side in degrees of the smallest grid cells for boxes. Each further level has cells four times as wide; those of the
# last are wider than the globe.
BOX_CELL_DEG = 0.01
BOX_LEVELS = 9


def point_in_boxes(points: DataFrame, boxes: DataFrame, lat_column: str, lng_column: str,
                   max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Pair rows of ``points`` with every box holding their point, edges included.

    ``boxes`` has ``box_id``, ``lower_lat``, ``lower_lng``, ``upper_lat``
    and ``upper_lng``. Corners are taken as given; swapped or NULL corners
    hold nothing. All box columns except the corners are carried.

    A box lies in the grid whose cells are just wider than it, so it touches
    at most four cells whatever its size. A point has one cell in each grid
    and meets only the boxes that touch it.
    """
    lat, lng = F.col(lat_column), F.col(lng_column)
    corners = ["lower_lat", "lower_lng", "upper_lat", "upper_lng"]
    extent = F.greatest(F.col("upper_lat") - F.col("lower_lat"), F.col("upper_lng") - F.col("lower_lng"))
    # Boxes wider than every grid's cells, which hold no more points than one around the globe, use the last.
    level = F.least(F.lit(BOX_LEVELS - 1), F.greatest(F.lit(0), F.ceil(F.log2(extent / BOX_CELL_DEG) / 2))).cast("int")

    def cell(degrees: Column) -> Column:
        clipped = F.greatest(F.lit(-360.0), F.least(F.lit(360.0), degrees))
        return F.floor(clipped / (F.lit(BOX_CELL_DEG) * F.pow(F.lit(4.0), F.col("_level"))))

    placed = (
        boxes.where((F.col("lower_lat") <= F.col("upper_lat")) & (F.col("lower_lng") <= F.col("upper_lng")))
        .withColumn("_level", F.when(extent > 0, level).otherwise(F.lit(0)))
        .withColumn("_y", F.explode(F.sequence(cell(F.col("lower_lat")), cell(F.col("upper_lat")))))
        .withColumn("_x", F.explode(F.sequence(cell(F.col("lower_lng")), cell(F.col("upper_lng")))))
        .withColumnsRenamed({c: f"_{c}" for c in corners})
    )
    keyed = (points.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(BOX_LEVELS - 1))))
             .withColumns({"_y": cell(lat), "_x": cell(lng)}))
    inside = lat.between(F.col("_lower_lat"), F.col("_upper_lat")) & lng.between(F.col("_lower_lng"), F.col("_upper_lng"))
    return (keyed.join(maybe_broadcast(placed, max_broadcast_rows), ["_level", "_y", "_x"]).where(inside)
            .drop("_level", "_y", "_x", *[f"_{c}" for c in corners]))

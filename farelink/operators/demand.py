"""Pickups that search boxes will see in coming hours.

A box has a share of all pickups, and all pickups follow the hour of the day.
Their product is the first guess for a box at an hour of the day. What the box
itself saw at that hour corrects the guess, the more so the more it saw.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.operators.joins import point_in_boxes
from farelink.operators.quantiles import values_at_ranks
from farelink.storage import write_parquet

# The first guess weighs as much as this many pickups seen.
GUESS_WEIGHT = 200.0
# Hours before this share of the past pickups hold only stray records, such as those of wrong clocks.
STRAY_SHARE = "0.005"


def _hours_at(hours: DataFrame, shares: list[str]) -> list[int]:
    """The earliest hours up to which at least the given shares of all pickups in ``hours`` (hour, n) lie."""
    counts = hours.groupBy(F.lit(0).alias("_all"), F.col("hour").alias("value")).agg(F.sum("n").alias("n"))
    total = counts.groupBy("_all").agg(F.sum("n").alias("n"))
    ranks = total.select("_all", F.explode(F.array(*[F.ceil(F.col("n") * F.lit(s).cast("decimal(10,9)")) for s in shares])).alias("rank")).distinct()
    # At most one row for each share.
    return sorted(r.value for r in values_at_ranks(counts, ranks, ["_all"]).collect())


def forecast_pickups(trips: DataFrame, boxes: DataFrame, work_dir: str, begin: str = "0.8", end: str = "0.99") -> DataFrame:
    """For each box and UTC hour of the forecast: box_id, hour, pickups and predicted_pickups.

    The forecast covers the hours from the one up to which the share
    ``begin`` of all trips is picked up to the one for ``end``. It is learned
    from the hours before. Boxes holding nothing are forecast as 0.
    ``work_dir`` is a new folder of the caller's run.
    """
    hour = F.floor(F.unix_micros("pickup_time") / F.lit(3_600_000_000))
    # Trips from one point in one hour meet the boxes once.
    points = write_parquet(trips.groupBy("pickup_lat", "pickup_lng", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")), os.path.join(work_dir, "points"))
    span = _hours_at(points, [begin, end])
    first, last = (span[0], span[-1]) if span else (0, -1)
    past = points.where(F.col("hour") < first)
    regular = _hours_at(past, [STRAY_SHARE])
    start = regular[0] if regular else first
    past, of_day = past.where(F.col("hour") >= start), F.pmod("hour", F.lit(24)).alias("of_day")
    corners = boxes.select("box_id", "lower_lat", "lower_lng", "upper_lat", "upper_lng")
    seen = write_parquet(point_in_boxes(points.where(F.col("hour").between(start, last)), corners, "pickup_lat", "pickup_lng")
                         .groupBy("box_id", "hour").agg(F.sum("n").alias("n")), os.path.join(work_dir, "boxes"))
    earlier = seen.where(F.col("hour") < first)
    # How many past hours there were for each hour of the day, those without pickups included.
    days = trips.sparkSession.range(start, max(first, start)).select(F.pmod("id", F.lit(24)).alias("of_day")).groupBy("of_day").agg(F.count(F.lit(1)).alias("days"))
    daily = past.groupBy(of_day).agg(F.sum("n").alias("all_at_hour"))
    everything = past.agg(F.sum("n").alias("all"))
    shares = earlier.groupBy("box_id").agg(F.sum("n").alias("of_box"))
    own = earlier.groupBy("box_id", of_day).agg(F.sum("n").alias("own"))
    hours = trips.sparkSession.range(first, last + 1).select(F.col("id").alias("hour"), F.pmod("id", F.lit(24)).alias("of_day"))
    guess = F.col("of_box") / F.col("all") * F.col("all_at_hour")
    corrected = guess * (F.coalesce("own", F.lit(0)) + GUESS_WEIGHT) / (guess + GUESS_WEIGHT) / F.col("days")
    # Hours of the day that the past lacks take the box's mean over all past hours.
    mean = F.col("of_box") / F.lit(float(max(first - start, 1)))
    # Boxes times hours is the size of the result.
    return (boxes.select("box_id").crossJoin(hours).join(shares, "box_id", "left").join(days, "of_day", "left").join(daily, "of_day", "left")
            .join(own, ["box_id", "of_day"], "left").crossJoin(everything).join(seen, ["box_id", "hour"], "left")
            .select("box_id", F.timestamp_micros(F.col("hour") * F.lit(3_600_000_000)).alias("hour"), F.coalesce("n", F.lit(0)).alias("pickups"),
                    F.coalesce(F.when(F.col("days").isNull(), mean).otherwise(corrected), F.lit(0.0)).alias("predicted_pickups")))

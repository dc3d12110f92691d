"""Trips between named areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.operators.joins import point_in_boxes
from farelink.operators.quantiles import medians
from farelink.storage import write_parquet


def box_flows(trips: DataFrame, boxes: DataFrame, work_dir: str) -> DataFrame:
    """For each pair of boxes with a trip from the first to the second: number of trips and their median duration.

    A box with itself is a pair, and a trip counts for every pair of boxes
    holding its ends. Reversed trips have a negative duration. Columns:
    from_box_id, to_box_id, trips, median_seconds. ``work_dir`` is a new
    folder of the caller's run.
    """
    corners = boxes.select("box_id", "lower_lat", "lower_lng", "upper_lat", "upper_lng")
    took = F.unix_micros("dropoff_time") - F.unix_micros("pickup_time")
    # Trips of equal duration between the same points meet the boxes once.
    flows = trips.groupBy("pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng", took.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    for end, name in (("pickup", "from_box_id"), ("dropoff", "to_box_id")):
        flows = point_in_boxes(flows, corners, f"{end}_lat", f"{end}_lng").withColumnRenamed("box_id", name)
    keys = ["from_box_id", "to_box_id"]
    counts = write_parquet(flows.groupBy(*keys, "value").agg(F.sum("n").alias("n")), work_dir)
    return medians(counts, keys).select(*keys, F.col("rows").alias("trips"), (F.col("median") / 1_000_000).alias("median_seconds"))

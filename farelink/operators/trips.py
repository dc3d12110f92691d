"""Cleaning and reshaping of raw trip records.

Every function is a lazy DataFrame transformation. Filters are plain
column predicates, so Catalyst pushes them into the scan and prunes the
columns that are not used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.functions.validity import (
    clean_condition,
    clean_filter,
    latitude_filter,
    longitude_filter,
    rule_failures,
)
from farelink.schema import RAW_COLUMNS, TRIP_COLUMNS, TRIP_SOURCE


def valid_latitude(raw: DataFrame, column: str = "pickup_latitude") -> DataFrame:
    """Rows whose ``column`` is a non-zero latitude in [-90, 90]."""
    return raw.where(latitude_filter(F.col(column)))


def valid_longitude(raw: DataFrame, column: str = "pickup_longitude") -> DataFrame:
    """Rows whose ``column`` is a non-zero longitude in [-180, 180]."""
    return raw.where(longitude_filter(F.col(column)))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that pass every cleaning rule, all columns unchanged.

    Rules: distance > 0 (NaN passes), pickup time ≠ dropoff time, and four
    non-zero coordinates in range. A NULL in any of the seven used columns
    drops the row. Reversed trips and exact duplicates stay.
    """
    return raw.where(clean_filter())


def to_trips(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Reshape raw records into the eight trip columns; ``keep`` columns go first."""
    kept = [F.col(c) for c in keep]
    return raw.select(*kept, *[F.col(TRIP_SOURCE[c]).alias(c) for c in TRIP_COLUMNS])


def trip_table(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Clean raw records and reshape them into trips."""
    return to_trips(clean_trips(raw), keep)


def constraint_violations(raw: DataFrame, boxes: DataFrame | None = None,
                          ranges: DataFrame | None = None) -> DataFrame:
    """One row per broken invariant: (source, row_id, rule).

    Points need latitude in [-90, 90] and longitude in [-180, 180] (zero is
    legal); boxes need valid corners and lower ≤ upper on both axes; time
    ranges need end ≥ begin. NULL or NaN in a checked value is a violation.
    Nothing is raised: bad rows are reported, not fatal.
    """

    def lat_ok(c):
        return F.coalesce(c.between(-90.0, 90.0), F.lit(False))

    def lng_ok(c):
        return F.coalesce(c.between(-180.0, 180.0), F.lit(False))

    def broken(pairs):
        return F.explode(F.array_compact(F.array(*[F.when(~ok, F.lit(rule)) for rule, ok in pairs])))

    trip_rules = [
        ("pickup_latitude", lat_ok(F.col("pickup_latitude"))),
        ("pickup_longitude", lng_ok(F.col("pickup_longitude"))),
        ("dropoff_latitude", lat_ok(F.col("dropoff_latitude"))),
        ("dropoff_longitude", lng_ok(F.col("dropoff_longitude"))),
    ]
    out = raw.select(
        F.lit("taxi_trips").alias("source"),
        F.lit(None).cast("bigint").alias("row_id"),
        broken(trip_rules).alias("rule"),
    )
    if boxes is not None:
        lo_lat, hi_lat = F.col("lower_lat"), F.col("upper_lat")
        lo_lng, hi_lng = F.col("lower_lng"), F.col("upper_lng")
        box_rules = [
            ("box_corner_latitude", lat_ok(lo_lat) & lat_ok(hi_lat)),
            ("box_corner_longitude", lng_ok(lo_lng) & lng_ok(hi_lng)),
            ("box_order", F.coalesce((lo_lat <= hi_lat) & (lo_lng <= hi_lng), F.lit(False))),
        ]
        out = out.unionByName(boxes.select(
            F.lit("search_boxes").alias("source"),
            F.col("box_id").cast("bigint").alias("row_id"),
            broken(box_rules).alias("rule"),
        ))
    if ranges is not None:
        range_rules = [
            ("range_order", F.coalesce(F.col("range_end") >= F.col("range_begin"), F.lit(False))),
        ]
        out = out.unionByName(ranges.select(
            F.lit("time_ranges").alias("source"),
            F.col("range_id").cast("bigint").alias("row_id"),
            broken(range_rules).alias("rule"),
        ))
    return out


def invalid_row_counts(raw: DataFrame) -> DataFrame:
    """How many rows each cleaning rule rejects on its own, plus 'clean' and 'total'.

    One pass: a single global aggregate of conditional counts, then a
    stack into (rule, rows).
    """
    failures = rule_failures()
    aggs = [F.count_if(cond).alias(rule) for rule, cond in failures.items()]
    aggs.append(F.count_if(clean_condition()).alias("clean"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    names = list(failures) + ["clean", "total"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return raw.agg(*aggs).selectExpr(f"stack({len(names)}, {stacked}) AS (rule, rows)")


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Raw records that occur more than once: the 18 columns, copies, clean.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, which is
    the meaning of "copy" here. The aggregate is partial on the map side,
    so repeated records are combined before the shuffle.
    """
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("clean", clean_condition())
    )

"""Column names and schemas shared by every job.

The raw schema is the 18-column layout of the trip record files, in file
order. It is fixed and never inferred. The trip shape keeps the eight
columns the linking work uses, flattened so that every column can be
pruned and pushed down on its own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 raw trip columns and their types, in file order.
RAW_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("RateCodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
)

RAW_COLUMNS: tuple[str, ...] = tuple(name for name, _ in RAW_FIELDS)

RAW_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in RAW_FIELDS])

# The trip shape: where and when the trip started and ended, passengers, metered distance.
TRIP_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("pickup_time", T.TimestampType()),
    ("pickup_lat", T.DoubleType()),
    ("pickup_lng", T.DoubleType()),
    ("dropoff_time", T.TimestampType()),
    ("dropoff_lat", T.DoubleType()),
    ("dropoff_lng", T.DoubleType()),
    ("passengers", T.IntegerType()),
    ("distance", T.DoubleType()),
)

TRIP_COLUMNS: tuple[str, ...] = tuple(name for name, _ in TRIP_FIELDS)

TRIP_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in TRIP_FIELDS])

# Raw column feeding each trip column.
TRIP_SOURCE: dict[str, str] = {
    "pickup_time": "tpep_pickup_datetime",
    "pickup_lat": "pickup_latitude",
    "pickup_lng": "pickup_longitude",
    "dropoff_time": "tpep_dropoff_datetime",
    "dropoff_lat": "dropoff_latitude",
    "dropoff_lng": "dropoff_longitude",
    "passengers": "passenger_count",
    "distance": "trip_distance",
}

FROM_COLUMNS: tuple[str, ...] = tuple(f"from_{c}" for c in TRIP_COLUMNS)
TO_COLUMNS: tuple[str, ...] = tuple(f"to_{c}" for c in TRIP_COLUMNS)
LINK_COLUMNS: tuple[str, ...] = FROM_COLUMNS + TO_COLUMNS

# Mean Earth radius in metres used for every metre/degree conversion.
EARTH_RADIUS_M = 6371000.0

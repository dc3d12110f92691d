"""Trip CSV files read with Spark's CSV source into the fixed raw schema.

The schema is fixed, never inferred. Every file must start with a header
naming the 18 raw columns in file order (case is ignored): Spark checks
each file's header against the schema, so a file whose header reorders or
renames columns fails instead of loading values into the wrong columns.
Files whose headers vary belong in the line-based parser of
``farelink.sources.csv_lines``, which binds columns by name per file.
Values that do not parse become NULL (PERMISSIVE mode); other reader
options pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelink.schema import RAW_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_trip_csv(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Headered trip CSV files at ``path`` as the 18 raw columns; times are read as UTC."""
    settings = {
        "header": "true",
        "mode": "PERMISSIVE",
        "enforceSchema": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
    }
    settings.update(options)
    return spark.read.schema(RAW_SCHEMA).options(**settings).csv(path)

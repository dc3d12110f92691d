"""Trip CSV files at given paths, each read by its own header.

Spark splits large files over tasks, and only the first split of a file has
its header. The headers are therefore collected first, into a written table
of one row per file, and then meet the lines of all splits as they do for
files held as a table of lines. Files may reorder or re-case the columns;
all lines of a file whose header lacks a column are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.sources.csv_lines import classify, header_positions
from farelink.storage import run_dir, write_parquet


def read_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the CSV files at ``paths``, classified and parsed.

    Columns as in ``csv_lines.classified_lines`` with the text of the line.
    ``file_id`` is the path of the file. ``line_no`` grows along a file but
    has gaps where the file was split. The header line itself is of kind
    ``header``, or ``empty`` where it is blank.
    """
    # Lines end at \n alone: a carriage return inside a line is part of it.
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"), F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("_start"))
    first = lines.where(F.col("_start") == 0).groupBy("file_id").agg(F.min_by("line", "line_no").alias("line"))
    heads = header_positions(write_parquet(first, run_dir(spark, "csv_headers")))
    return classify(lines.select("file_id", "line_no", "line"), heads, keep_text=True)

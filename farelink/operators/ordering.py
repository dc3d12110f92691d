"""Total orders and consecutive ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task. ``with_global_rank`` instead range-sorts the data across tasks and
writes it, counts each sorted partition, turns the counts into offsets on a
table with one row per partition, and adds each row's offset to its position
inside its partition. Range bounds come from a sample, so a second
evaluation could cut the partitions elsewhere; counts and positions are
therefore both read from the one written copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelink.storage import run_dir, write_parquet

_PARTITION_BITS = 33


def with_global_rank(df: DataFrame, order: Sequence[Column], rank_column: str = "rank") -> DataFrame:
    """Sort ``df`` by ``order`` and add consecutive ranks 1, 2, … in that order.

    The order must be total over the columns that matter: rows equal in
    every sort key take consecutive ranks in any order.
    """
    sorted_df = write_parquet(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()),
                              run_dir(df.sparkSession, "sorted"))
    with_part = sorted_df.withColumns({
        "_part": F.shiftright(F.col("_row_id"), _PARTITION_BITS),
        "_pos": F.col("_row_id").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1)),
    })
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: small enough for a single task and a broadcast.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        with_part.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(rank_column, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
        .drop("_row_id", "_part", "_pos", "_offset")
    )


def first_n(df: DataFrame, order: Sequence[Column], n: int, rank_column: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with ranks 1..n.

    Uses a distributed top-k (each task keeps its best n), so at most n
    rows ever meet in one place.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("bigint"))

"""Exact quantiles of groups of any size.

A group is never sorted or held as a whole. Its values are first counted in
wide ranges, then the range that holds the wanted rank in narrower ones, then
by value. No step compares more than about four million counts of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits dropped from the values in each step.
STEPS = (42, 21, 0)


def values_at_ranks(counts: DataFrame, ranks: DataFrame, keys: list[str]) -> DataFrame:
    """The values at given ranks of sorted groups.

    ``counts`` has the ``keys``, a bigint ``value`` and ``n``, how often the
    group has it; it is read once for each step. ``ranks`` has the keys and
    ``rank``, from 1. Returns keys, rank and value. Ranks that a group does
    not have, and groups with a NULL key, give no row.
    """
    state = ranks.select(*keys, "rank", F.col("rank").alias("_left"))
    on, before = list(keys), None
    for bits in STEPS:
        part = F.shiftright("value", bits)
        rows = counts.groupBy(*keys, part.alias("_part")).agg(F.sum("n").alias("n"))
        if before is not None:
            rows = rows.withColumn("_range", F.shiftright("_part", before - bits))
        upto = F.sum("n").over(Window.partitionBy(*keys, "rank").orderBy("_part"))
        found = rows.join(state, on).withColumn("_upto", upto).where((F.col("_upto") >= F.col("_left")) & (F.col("_upto") - F.col("n") < F.col("_left")))
        state = found.select(*keys, "rank", (F.col("_left") - F.col("_upto") + F.col("n")).alias("_left"), F.col("_part").alias("_range"))
        on, before = [*keys, "_range"], bits
    return state.select(*keys, "rank", F.col("_range").alias("value"))


def medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``counts`` (keys, bigint ``value``, ``n``): ``rows`` and ``median``, the mean of the two middle values if even."""
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("rows"))
    middle = F.array_distinct(F.array(F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1))
    found = values_at_ranks(counts, totals.select(*keys, F.explode(middle).alias("rank")), keys)
    return totals.join(found.groupBy(*keys).agg(F.avg("value").alias("median")), keys)

"""Consecutive ranks over sorted partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelink.operators.ordering import with_global_rank


def test_ranks_are_consecutive_without_exchange_reuse(spark):
    """Range bounds are sampled; positions and counts must still come from one cut."""
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).repartition(16).select((F.col("id") * 7919 % 200_003).alias("x"))
        ranked = with_global_rank(rows, [F.col("x")])
        figures = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(figures) == (200_000, 1, 200_000)
        lower = ranked.select((F.col("rank") + 1).alias("rank"), F.col("x").alias("before"))
        assert ranked.join(lower, "rank").where("before >= x").count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_no_rows_have_no_ranks(spark):
    assert with_global_rank(spark.range(0).toDF("x"), [F.col("x")]).count() == 0

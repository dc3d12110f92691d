"""How long a trip will take, from what is known at its pickup.

A random forest learns the logarithm of the duration from the distance as the
crow flies, both points, the time of the day and week, and the number of
passengers. The trained model is a Spark ML pipeline that can be saved.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.functions.geo import great_circle_m
from farelink.operators.quantiles import values_at_ranks
from farelink.operators.report import MICROS_PER_DAY, MICROS_PER_HOUR
from farelink.schema import TRIP_COLUMNS


def _known_at_pickup() -> dict[str, Column]:
    us = F.unix_micros("pickup_time")
    metres = great_circle_m(F.col("pickup_lat"), F.col("pickup_lng"), F.col("dropoff_lat"), F.col("dropoff_lng"))
    return {
        "_log_metres": F.log1p(metres), "_hour": F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR),
        # 1970-01-01 was a Thursday; 0 is Monday.
        "_day": F.pmod(F.floor(us / F.lit(MICROS_PER_DAY)) + 3, F.lit(7)).cast("double"),
        **{f"_{c}": F.col(c) for c in ("pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng")},
        "_passengers": F.coalesce("passengers", F.lit(-1)).cast("double"),
    }


def split_by_pickup(trips: DataFrame, share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The earliest trips that make up at least ``share`` of all, and those picked up later."""
    counts = trips.groupBy(F.lit(0).alias("_all"), F.unix_micros("pickup_time").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    rank = counts.groupBy("_all").agg(F.ceil(F.sum("n") * F.lit(str(share)).cast("decimal(10,9)")).alias("rank"))
    last = values_at_ranks(counts, rank, ["_all"]).first()
    if last is None:
        return trips, trips
    early = F.unix_micros("pickup_time") <= F.lit(last.value)
    return trips.where(early), trips.where(~early)


def train_durations(trips: DataFrame, trees: int = 20, depth: int = 8, seed: int = 7) -> PipelineModel:
    """A model of the duration of ``trips``, all of which must end after they begin."""
    seconds = (F.unix_micros("dropoff_time") - F.unix_micros("pickup_time")) / F.lit(1_000_000)
    known = _known_at_pickup()
    rows = trips.select(F.log(F.greatest(seconds, F.lit(1.0))).alias("_log_seconds"), *[c.alias(name) for name, c in known.items()])
    assembler = VectorAssembler(inputCols=list(known), outputCol="_known")
    # The distance says most, so every split may use it. All trees grow in the same passes over the data.
    forest = RandomForestRegressor(featuresCol="_known", labelCol="_log_seconds", predictionCol="_log_seconds_predicted",
                                   numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=seed)
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """``trips`` with ``predicted_seconds``."""
    found = model.transform(trips.select(*TRIP_COLUMNS).withColumns(_known_at_pickup()))
    return found.select(*TRIP_COLUMNS, F.exp("_log_seconds_predicted").alias("predicted_seconds"))

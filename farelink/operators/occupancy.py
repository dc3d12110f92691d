"""How many taxis are under way at once.

Trips become steps up and down at their ends. Steps are added up by instant,
then by second, by hour and over all hours, so that no window sorts more than
the instants of one second, the seconds of one hour, or one row for each hour,
however many trips an hour holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelink.operators.report import MICROS_PER_HOUR
from farelink.schema import TRIP_COLUMNS

_SECOND = 1_000_000


def _steps(trips: DataFrame) -> DataFrame:
    """(at, step): by how much the number of trips under way changes, for each microsecond at which it does."""
    begin = F.struct(F.unix_micros("pickup_time").alias("at"), F.lit(1).cast("bigint").alias("step"))
    end = F.struct(F.unix_micros("dropoff_time").alias("at"), F.lit(-1).cast("bigint").alias("step"))
    return trips.select(F.explode(F.array(begin, end)).alias("s")).groupBy("s.at").agg(F.sum("s.step").alias("step")).where("step <> 0")


def taxis_in_use_by_hour(trips: DataFrame) -> DataFrame:
    """For each UTC hour with a trip under way: ``hour``, ``peak_trips`` and ``busy_seconds``.

    A trip is under way from its pickup up to, but not including, its
    dropoff. ``peak_trips`` is the largest number of trips under way at one
    instant of the hour, and ``busy_seconds`` their time within the hour.
    Equal rows are one trip; those that don't end after they begin are left out.
    """
    steps = _steps(trips.select(*TRIP_COLUMNS).distinct().where("dropoff_time > pickup_time"))
    hour, second = (F.col("at") - F.pmod("at", F.lit(width)) for width in (MICROS_PER_HOUR, _SECOND))
    upto = lambda key, order: F.sum("step").over(Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    # ``top`` is the most that a second or an hour adds to the trips under way before it.
    left = (F.col("step") * (hour + MICROS_PER_HOUR - F.col("at")).cast("decimal(20,0)")).alias("left")
    seconds = (steps.select("at", "step", second.alias("second"), left).withColumn("upto", upto("second", "at"))
               .groupBy("second").agg(F.min("at").alias("at"), F.sum("step").alias("step"), F.max("upto").alias("top"), F.sum("left").alias("left")))
    hours = (seconds.withColumn("hour", hour).withColumn("top", upto("hour", "second") - F.col("step") + F.col("top"))
             .groupBy("hour").agg(F.min("at").alias("first"), F.sum("step").alias("step"), F.max("top").alias("top"), F.sum("left").alias("left")))
    # One row for each hour in which trips begin or end, so few that one task orders them.
    order = Window.orderBy("hour")
    after = F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, 0))
    hours = hours.withColumns({"after": after, "next": F.lead("hour").over(order)}).withColumn("before", F.col("after") - F.col("step"))
    # Trips from before the hour count at its start unless something changes at that very instant.
    top = F.when(F.col("first") > F.col("hour"), F.greatest("top", F.lit(0))).otherwise(F.col("top"))
    changing = hours.select("hour", (F.col("before") + top).alias("peak"), (F.col("before") * F.lit(MICROS_PER_HOUR).cast("decimal(20,0)") + F.col("left")).alias("busy"))
    width = F.lit(MICROS_PER_HOUR)
    steady = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + width)).select(
        F.explode(F.sequence(F.col("hour") + width, F.col("next") - width, width)).alias("hour"), F.col("after").alias("peak"),
        (F.col("after") * width.cast("decimal(20,0)")).alias("busy"))
    return changing.where("peak > 0").unionByName(steady).select(
        F.timestamp_micros("hour").alias("hour"), F.col("peak").alias("peak_trips"), (F.col("busy") / _SECOND).cast("double").alias("busy_seconds"))

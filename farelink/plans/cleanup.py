"""Removing repeated records from trip and link tables that already hold them.

A trip in the table doesn't tell which record it came from, so the records say
how many copies of a trip may stay. Only trips with too many copies are looked
at, and their links are thinned by the same shares, without linking anything
again. Cleaning a clean table therefore changes nothing.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.operators.report import utc_hour_start
from farelink.operators.trips import duplicate_trip_report, to_trips
from farelink.plans import jobs
from farelink.plans.trip_reports import raw_trips
from farelink.schema import RAW_COLUMNS, TRIP_COLUMNS
from farelink.storage import run_dir, write_parquet


def _same(left: str, right: str) -> Column:
    """Whether two trips, told apart by a prefix of their columns, are equal; NULL equals NULL."""
    return reduce(and_, [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in TRIP_COLUMNS])


def surplus_copies(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips that stand more often in ``trips`` than there are different records of them.

    Returns the trip columns, ``held``, how often the table has the trip,
    and ``records``, how often it should.
    """
    repeated = to_trips(duplicate_trip_report(raw).where("clean")).distinct()
    named = repeated.toDF(*[f"_{c}" for c in TRIP_COLUMNS])
    # Records that stand once may share a trip with repeated ones, and count too.
    of_repeated = to_trips(raw, RAW_COLUMNS).join(named, _same("", "_"), "left_semi")
    records = of_repeated.distinct().groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
    held = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("held"))
    expected = records.toDF(*[f"_{c}" for c in TRIP_COLUMNS], "records")
    return held.join(expected, _same("", "_")).where("held > records").select(*TRIP_COLUMNS, "held", "records")


def _repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as often as ``times`` says."""
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), times))).drop("_copy")


def remove_copies(raw: DataFrame, trips: DataFrame, links: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write ``trips`` and ``links`` under ``out`` as they are when each record of ``raw`` counts once, and return them.

    Records are copies when all their columns are equal. Different records
    stay, even if their trips are equal. ``links`` must hold all links among
    ``trips``, copies included.
    """
    surplus = write_parquet(surplus_copies(raw, trips), os.path.join(out, "surplus"))
    one = surplus.toDF(*[f"_{c}" for c in TRIP_COLUMNS], "held", "records")
    kept = trips.join(one, _same("", "_"), "left_anti").unionByName(_repeated(surplus, F.col("records")).select(*TRIP_COLUMNS))
    # A link between trips that stand m and n times stands m times n times.
    marked = links
    for end in ("from", "to"):
        marked = marked.join(surplus.toDF(*[f"_{end}_{c}" for c in TRIP_COLUMNS], f"_{end}_held", f"_{end}_records"), _same(f"{end}_", f"_{end}_"), "left")
    touched = F.col("_from_held").isNotNull() | F.col("_to_held").isNotNull()
    shares = [F.coalesce(f"_{end}_records", F.lit(1)) for end in ("from", "to")], [F.coalesce(f"_{end}_held", F.lit(1)) for end in ("from", "to")]
    thinned = (marked.where(touched).groupBy(*links.columns, shares[0][0].alias("_a"), shares[0][1].alias("_b"), (shares[1][0] * shares[1][1]).alias("_held"))
               .agg(F.count(F.lit(1)).alias("_n")))
    fewer = _repeated(thinned, F.expr("_n div _held * _a * _b")).select(*links.columns)
    return (write_parquet(kept, os.path.join(out, "trips")),
            write_parquet(marked.where(~touched).select(*links.columns).unionByName(fewer), os.path.join(out, "links")))


def changed_hours(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """UTC hours in which two states of a trip and a link table differ in number.

    Trips count in the hour of their pickup, links in that of the following
    pickup. Columns: hour, trips_before, trips_after, links_before, links_after.
    """
    names = ("trips_before", "trips_after", "links_before", "links_after")
    parts = []
    for name, rows, time in zip(names, (before[0], after[0], before[1], after[1]), ("pickup_time", "pickup_time", "to_pickup_time", "to_pickup_time")):
        counts = rows.groupBy(utc_hour_start(F.col(time)).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.select("hour", *[(F.col("n") if name == other else F.lit(0).cast("bigint")).alias(other) for other in names]))
    return (reduce(DataFrame.unionByName, parts).groupBy("hour").agg(*[F.sum(name).alias(name) for name in names])
            .where("trips_before <> trips_after or links_before <> links_after"))


def duplicate_trip_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trip and link tables, remove the copies of repeated records from both, and restate the hours that change."""
    before = jobs.build_trip_table(spark, folder), jobs.build_link_table(spark, folder)
    return changed_hours(before, remove_copies(raw_trips(spark, folder), *before, run_dir(spark, "cleanup")))

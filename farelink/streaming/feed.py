"""The trip feed as a stream: drop resends, quarantine late and invalid records,
load clean trips and link them as they arrive.

The feed delivers trip records at least once: a record may be re-sent later
under a new ``feed_offset`` with identical trip columns. The arrival with
the smallest offset counts, in whatever order the files land. Each micro-batch

1. finds, for every record, the arrival with the smallest offset in the
   batch (a grouped minimum over the 18 trip columns, NULL equal to NULL);
2. compares it with the arrival held from earlier batches. These are stored
   by UTC dropoff date and a resend carries its original's dropoff, so only
   the dates present in the batch are read. A larger offset is a resend; a
   smaller one replaces the arrival held;
3. marks the rest ``late`` (received more than ``late_after`` after the
   dropoff), ``invalid`` (fails a cleaning rule) or ``loaded``;
4. links the newly loaded trips among themselves and with the trips loaded
   before, in both directions;
5. writes its arrivals, links and changes of the counts, less what replaced
   arrivals had added, and shows them all by one commit.

A batch that stopped before its commit left nothing visible and runs again;
one that committed is skipped. So every batch counts once, and the stream's
checkpoint makes a restarted job resume after the last committed batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelink.functions.validity import clean_condition
from farelink.operators.joins import point_in_boxes
from farelink.operators.linking import (
    DEFAULT_DISTANCE_M,
    DEFAULT_DURATION,
    link_distance_m,
    link_gap_seconds,
    links_touching,
    same_location,
)
from farelink.operators.regions import duration_micros
from farelink.operators.report import gap_stat_columns, utc_date, utc_hour_start
from farelink.storage import CommittedTables, new_attempt
from farelink.schema import RAW_COLUMNS, RAW_FIELDS, TRIP_COLUMNS, TRIP_SOURCE
from farelink.streaming.batches import landed_files, run_batches

FEED_SCHEMA = T.StructType(
    [T.StructField("feed_offset", T.LongType(), True), T.StructField("received_at", T.TimestampType(), True)]
    + [T.StructField(name, dtype, True) for name, dtype in RAW_FIELDS]
)

# A record received more than this long after its dropoff is not loaded.
LATE_AFTER = timedelta(hours=24)

# Most distinct dropoff dates in one batch for which stored records are read by date.
MAX_DATE_FILTER = 1000

_ARRIVALS = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField("status", T.StringType(), True), T.StructField("replaces", T.LongType(), True),
       T.StructField("dropoff_date", T.DateType(), True)]
)
_REPLACED = T.StructType([T.StructField("feed_offset", T.LongType(), True)])
_LINKS = T.StructType([
    T.StructField("from_offset", T.LongType(), True), T.StructField("to_offset", T.LongType(), True),
    T.StructField("gap_seconds", T.LongType(), True), T.StructField("distance_m", T.DoubleType(), True),
    T.StructField("to_pickup_time", T.TimestampType(), True), T.StructField("same_location", T.BooleanType(), True),
])
# Changes of the counts, summed by readers.
_TRIP_COUNTS = T.StructType([T.StructField("trips", T.LongType(), True)])
_LINK_COUNTS = T.StructType([
    T.StructField("hour_start", T.TimestampType(), True), T.StructField("gap_seconds", T.LongType(), True),
    T.StructField("same_location", T.BooleanType(), True), T.StructField("links", T.LongType(), True),
])
_STANDS = T.StructType([
    T.StructField("box_id", T.LongType(), True), T.StructField("window_start", T.TimestampType(), True),
    T.StructField("pickups", T.LongType(), True),
])


def _same_record(left: str, right: str) -> list[Column]:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in RAW_COLUMNS]


def late_condition(late_after: timedelta = LATE_AFTER) -> Column:
    """Received more than ``late_after`` after the dropoff; false when the dropoff time is NULL."""
    limit = F.lit(duration_micros(late_after))
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("tpep_dropoff_datetime"))
    return F.coalesce(lag > limit, F.lit(False))


def mark_first_arrivals(rows: DataFrame) -> DataFrame:
    """Add ``_first``: true on the smallest feed_offset of each record among ``rows``, where no offset repeats.

    The minimum is a grouped aggregate, partial on the map side, so a
    record sent many times is combined before the shuffle. The rows are then
    found by their offset alone.
    """
    # With both columns it reads the rows just as the join does, so Spark prepares them once for both.
    first = F.min(F.struct("feed_offset", "received_at"))
    firsts = rows.groupBy(*RAW_COLUMNS).agg(first.alias("_arrival")).select("_arrival.feed_offset", F.lit(True).alias("_is_first"))
    return (rows.join(firsts, "feed_offset", "left")
            .select(*rows.columns, F.coalesce("_is_first", F.lit(False)).alias("_first")))


def classify_feed(feed: DataFrame, late_after: timedelta = LATE_AFTER) -> DataFrame:
    """The whole feed as a batch, each row with ``status``: resend, late, invalid or loaded."""
    marked = mark_first_arrivals(feed.select(*FEED_SCHEMA.fieldNames()))
    status = (
        F.when(~F.col("_first"), F.lit("resend"))
        .when(late_condition(late_after), F.lit("late"))
        .when(~clean_condition(), F.lit("invalid"))
        .otherwise(F.lit("loaded"))
    )
    return marked.withColumn("status", status).drop("_first")


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of trip feed Parquet files landing under ``path`` (a folder, glob or single file)."""
    return landed_files(spark, path, FEED_SCHEMA, max_files_per_trigger)


def trip_shape(records: DataFrame) -> DataFrame:
    """feed_offset and the eight trip columns of feed records."""
    return records.select("feed_offset", *[F.col(TRIP_SOURCE[c]).alias(c) for c in TRIP_COLUMNS])


def _current_arrivals(tables: CommittedTables) -> DataFrame:
    """Committed arrivals that are neither resends nor replaced by one with a smaller offset."""
    return (tables.read("arrivals", _ARRIVALS).where(F.col("status") != "resend")
            .join(tables.read("replaced", _REPLACED), "feed_offset", "left_anti"))


def _current_links(tables: CommittedTables) -> DataFrame:
    """Committed links without those of replaced arrivals."""
    replaced = tables.read("replaced", _REPLACED)
    return (tables.read("links", _LINKS)
            .join(replaced.select(F.col("feed_offset").alias("from_offset")), "from_offset", "left_anti")
            .join(replaced.select(F.col("feed_offset").alias("to_offset")), "to_offset", "left_anti")
            .select(*_LINKS.fieldNames()))


def _links_of(links: DataFrame, trips: DataFrame) -> DataFrame:
    """The ``links`` with an end among the feed offsets of ``trips``, each once."""
    froms = trips.select(F.col("feed_offset").alias("from_offset"))
    tos = trips.select(F.col("feed_offset").alias("to_offset"))
    return (links.join(froms, "from_offset", "left_semi")
            .unionByName(links.join(tos, "to_offset", "left_semi").join(froms, "from_offset", "left_anti")))


class FeedJob:
    """Processes micro-batches of the trip feed into the tables under ``out``.

    ``boxes`` (optional) are the search boxes whose pickups are counted per
    15-minute window of pickup time. With ``find_links`` false, trips are
    loaded and counted but not linked.
    """

    def __init__(self, out: str, boxes: DataFrame | None = None,
                 duration: timedelta | int | float = DEFAULT_DURATION, distance_m: float = DEFAULT_DISTANCE_M,
                 late_after: timedelta = LATE_AFTER, find_links: bool = True):
        self.out = out
        self.boxes = boxes
        self.duration = duration
        self.distance_m = distance_m
        self.late_after = late_after
        self.find_links = find_links

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to run again for the same ``batch_id``."""
        tables, work, attempt = CommittedTables(batch.sparkSession, self.out), str(batch_id), new_attempt()
        if tables.is_committed(work):
            return
        held = _current_arrivals(tables)
        # The first batch has nothing to be compared or linked with.
        begun = tables.has_commits()
        # Rows of a date come together, so a batch adds few files to it.
        arrivals = tables.write(self._classify(batch, held if begun else None).hint("rebalance", "dropoff_date"),
                                "arrivals", attempt, partition_by=("dropoff_date",))
        replaced = tables.write(arrivals.where(F.col("replaces").isNotNull())
                                .select(F.col("replaces").alias("feed_offset")), "replaced", attempt)
        loaded = F.col("status") == "loaded"
        new_trips = trip_shape(arrivals.where(loaded))
        held_trips = trip_shape(held.where(loaded))
        out_of_order = not replaced.isEmpty()
        trip_changes = new_trips.withColumn("change", F.lit(1))
        if out_of_order:
            dropped = held_trips.join(replaced, "feed_offset", "left_semi")
            held_trips = held_trips.join(replaced, "feed_offset", "left_anti")
            trip_changes = trip_changes.unionByName(dropped.withColumn("change", F.lit(-1)))
        self._write_trip_counts(tables, attempt, trip_changes)
        if self.find_links:
            links = tables.write(self._new_links(new_trips, held_trips if begun else None), "links", attempt)
            link_changes = links.withColumn("change", F.lit(1))
            if out_of_order:
                link_changes = link_changes.unionByName(
                    _links_of(_current_links(tables), replaced).withColumn("change", F.lit(-1)))
            tables.write(link_changes.groupBy(utc_hour_start(F.col("to_pickup_time")).alias("hour_start"),
                                              "gap_seconds", "same_location")
                         .agg(F.sum("change").alias("links")), "link_counts", attempt)
        tables.commit(work, attempt)

    def _classify(self, batch: DataFrame, held: DataFrame | None) -> DataFrame:
        """The arrivals of a batch that are not ``held`` yet, with their status and the offset each replaces."""
        # A file may land twice within one batch.
        marked = mark_first_arrivals(batch.select(*FEED_SCHEMA.fieldNames()).dropDuplicates(["feed_offset"]))
        date = utc_date(F.col("tpep_dropoff_datetime")).alias("dropoff_date")
        marked = marked.select("*", date)
        if held is None:
            compared = marked.withColumn("_held", F.lit(None).cast("bigint"))
        else:
            dates = [r[0] for r in batch.select(date).distinct().limit(MAX_DATE_FILTER + 1).collect()]
            if len(dates) <= MAX_DATE_FILTER:
                by_date = F.coalesce(F.col("dropoff_date").isin([d for d in dates if d is not None]), F.lit(False))
                held = held.where(by_date | F.col("dropoff_date").isNull() if None in dates else by_date)
            seen = held.select(F.col("feed_offset").alias("_held"), *RAW_COLUMNS)
            compared = (marked.alias("n").join(seen.alias("s"), _same_record("n", "s"), "left").select("n.*", "s._held")
                        .where(F.col("_held").isNull() | (F.col("feed_offset") != F.col("_held"))))
        status = (
            F.when(~F.col("_first") | F.coalesce(F.col("feed_offset") > F.col("_held"), F.lit(False)), F.lit("resend"))
            .when(late_condition(self.late_after), F.lit("late"))
            .when(~clean_condition(), F.lit("invalid"))
            .otherwise(F.lit("loaded"))
        )
        return (compared.withColumn("status", status)
                .withColumn("replaces", F.when(F.col("status") != "resend", F.col("_held")))
                .select(*_ARRIVALS.fieldNames()))

    def _new_links(self, new_trips: DataFrame, held_trips: DataFrame | None) -> DataFrame:
        links = links_touching(new_trips, held_trips, self.duration, self.distance_m, keep=("feed_offset",))
        return links.select(
            F.col("from_feed_offset").alias("from_offset"),
            F.col("to_feed_offset").alias("to_offset"),
            link_gap_seconds().alias("gap_seconds"),
            link_distance_m().alias("distance_m"),
            F.col("to_pickup_time"),
            same_location(links).alias("same_location"),
        )

    def _write_trip_counts(self, tables: CommittedTables, attempt: str, changes: DataFrame) -> None:
        tables.write(changes.agg(F.sum("change").alias("trips")), "trip_counts", attempt)
        if self.boxes is None:
            return
        window_us = F.lit(15 * 60 * 1_000_000)
        start = F.timestamp_micros(F.floor(F.unix_micros(F.col("pickup_time")) / window_us) * window_us)
        inside = point_in_boxes(changes.select("pickup_time", "pickup_lat", "pickup_lng", "change"),
                                self.boxes.select("box_id", "lower_lat", "lower_lng", "upper_lat", "upper_lng"),
                                "pickup_lat", "pickup_lng")
        tables.write(inside.groupBy(F.col("box_id").cast("bigint").alias("box_id"), start.alias("window_start"))
                     .agg(F.sum("change").alias("pickups")), "stands", attempt)

    def run(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream from ``source``; with ``available_now`` it stops when the input is consumed."""
        return run_batches(source, self.process, checkpoint, available_now)


def loaded_trips(spark: SparkSession, out: str) -> DataFrame:
    """The clean trip table the feed loaded: feed_offset and the eight trip columns."""
    return trip_shape(_current_arrivals(CommittedTables(spark, out)).where(F.col("status") == "loaded"))


def first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """One row per distinct record: its first arrival, all feed columns."""
    return _current_arrivals(CommittedTables(spark, out)).select(*FEED_SCHEMA.fieldNames())


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Feed rows not loaded: feed_offset and reason (resend, late or invalid)."""
    tables = CommittedTables(spark, out)
    rejected = _current_arrivals(tables).where(F.col("status") != "loaded").select("feed_offset", "status")
    resends = tables.read("arrivals", _ARRIVALS).where(F.col("status") == "resend").select("feed_offset")
    # A file that lands again lists its resends again.
    resends = resends.unionByName(tables.read("replaced", _REPLACED)).distinct()
    return (rejected.withColumnRenamed("status", "reason")
            .unionByName(resends.select("feed_offset", F.lit("resend").alias("reason"))))


def feed_links(spark: SparkSession, out: str) -> DataFrame:
    """Links among loaded feed trips: from_offset, to_offset, gap_seconds, distance_m."""
    return _current_links(CommittedTables(spark, out)).select("from_offset", "to_offset", "gap_seconds", "distance_m")


def hourly_link_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per UTC hour of follow-on pickup: links, same-location links, summed gap seconds."""
    return CommittedTables(spark, out).read("link_counts", _LINK_COUNTS).groupBy("hour_start").agg(
        F.sum("links").alias("links"),
        F.sum(F.when(F.col("same_location"), F.col("links")).otherwise(0)).alias("same_location_links"),
        F.sum(F.col("links") * F.col("gap_seconds")).alias("gap_sum_seconds"),
    ).where(F.col("links") > 0)


def link_summary(spark: SparkSession, out: str) -> DataFrame:
    """The flagship summary, combined from the counts of every batch."""
    tables = CommittedTables(spark, out)
    trips = tables.read("trip_counts", _TRIP_COUNTS).agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
    gaps = (tables.read("link_counts", _LINK_COUNTS).groupBy("gap_seconds", "same_location")
            .agg(F.sum("links").alias("links")).where(F.col("links") > 0))
    pairs, same = F.col("links"), F.col("same_location")
    return trips.crossJoin(gaps.agg(
        F.coalesce(F.sum(pairs), F.lit(0)).alias("links"),
        F.coalesce(F.sum(F.when(same, pairs)), F.lit(0)).alias("same_location_links"),
        *gap_stat_columns(F.when(same, F.col("gap_seconds")), pairs),
    ))


def stand_counts(spark: SparkSession, out: str) -> DataFrame:
    """Loaded pickups per search box and 15-minute window of pickup time."""
    counts = CommittedTables(spark, out).read("stands", _STANDS).groupBy("box_id", "window_start")
    return counts.agg(F.sum("pickups").alias("pickups")).where(F.col("pickups") > 0)

"""A trip and link table that grows by merging newly arrived trips.

The store shows only committed merges: one that fails halfway leaves nothing
visible and can be run again.

A merge takes trips keyed by ``feed_offset`` (base trips, loaded before any
feed, have no key). Trips under new keys are added. A trip that differs from
the one held under its key replaces it, as the key's next revision, and the
links of the old revision go. Only links that touch an added trip are computed.
Merging the same records again changes nothing.

Each merge also writes by how much it changes the trips and links of every
hour. Sums of these changes are the hourly figures, and a merge restates only
the hours it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelink.functions.validity import clean_condition
from farelink.operators import linking
from farelink.operators.report import utc_hour_start
from farelink.plans.trip_reports import clean_trip_table
from farelink.sources.tables import read_table
from farelink.schema import LINK_COLUMNS, TRIP_COLUMNS, TRIP_FIELDS
from farelink.storage import CommittedTables, new_attempt, run_dir, write_parquet
from farelink.streaming import feed

# A revision of a keyed trip; both are NULL for base trips.
_KEY = ("feed_offset", "revision")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_RETIRED = _schema(*[(c, T.LongType()) for c in _KEY])
_TRIPS = _schema(*[(c, T.LongType()) for c in _KEY], *TRIP_FIELDS)
_LINKS = _schema(
    *[(f"{end}_{c}", T.LongType()) for end in ("from", "to") for c in _KEY],
    *[(f"{end}_{c}", dtype) for end in ("from", "to") for c, dtype in TRIP_FIELDS],
    ("gap_seconds", T.LongType()), ("distance_m", T.DoubleType()),
)
# By merge and UTC hour: trips by their pickup, links by the following pickup.
_HOURS = _schema(("merge", T.StringType()), ("hour", T.TimestampType()), ("trips", T.LongType()), ("links", T.LongType()))


def _hourly(trips: DataFrame, links: DataFrame, sign: int) -> DataFrame:
    """``sign`` for each trip and link, by hour."""
    one, none = F.lit(sign).cast("bigint"), F.lit(0).cast("bigint")
    return (trips.select(utc_hour_start(F.col("pickup_time")).alias("hour"), one.alias("trips"), none.alias("links"))
            .unionByName(links.select(utc_hour_start(F.col("to_pickup_time")).alias("hour"), none.alias("trips"), one.alias("links"))))


class LinkStore:
    """Trips and their default links under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = CommittedTables(spark, root)

    def _current_trips(self) -> DataFrame:
        return self.tables.read("trips", _TRIPS).join(self.tables.read("retired", _RETIRED), list(_KEY), "left_anti")

    def trips(self) -> DataFrame:
        """The trips: feed_offset (NULL for base trips) and the eight trip columns."""
        return self._current_trips().select("feed_offset", *TRIP_COLUMNS)

    def links(self) -> DataFrame:
        """The links: from_offset, to_offset, the 16 link columns, gap and distance."""
        links = self._links()
        return links.select(F.col("from_feed_offset").alias("from_offset"), F.col("to_feed_offset").alias("to_offset"),
                            *LINK_COLUMNS, "gap_seconds", "distance_m")

    def _links(self) -> DataFrame:
        links, retired = self.tables.read("links", _LINKS), self.tables.read("retired", _RETIRED)
        for end in ("from", "to"):
            keys = [f"{end}_{c}" for c in _KEY]
            links = links.join(retired.toDF(*keys), keys, "left_anti")
        return links

    def hours(self, merge: str | None = None) -> DataFrame:
        """Trips and links of each UTC hour: hour, trips, links.

        With the name of the latest ``merge``, only the hours it changed:
        hour, trips_before, trips_after, links_before, links_after.
        """
        changes = self.tables.read("hours", _HOURS)
        if merge is None:
            return changes.groupBy("hour").agg(F.sum("trips").alias("trips"), F.sum("links").alias("links"))
        own = F.col("merge") == merge
        sums = [F.coalesce(F.sum(F.when(rows, F.col(c))), F.lit(0)).alias(f"{c}_{when}")
                for c in ("trips", "links") for when, rows in (("before", ~own), ("after", F.lit(True)))]
        return changes.groupBy("hour").agg(*sums, F.max(own).alias("_changed")).where("_changed").drop("_changed")

    def merge(self, trips: DataFrame) -> str:
        """Add or replace ``trips`` (feed_offset and the eight trip columns) and their links. Returns the merge's name."""
        attempt, held = new_attempt(), self._current_trips()
        given = trips.select(F.col("feed_offset").cast("bigint").alias("feed_offset"), *TRIP_COLUMNS)
        known = held.where(F.col("feed_offset").isNotNull()).select(
            "feed_offset", F.col("revision").alias("_revision"), F.struct(*TRIP_COLUMNS).alias("_trip"))
        changed = (given.where(F.col("feed_offset").isNotNull()).join(known, "feed_offset", "left")
                   .where(F.col("_revision").isNull() | ~F.struct(*TRIP_COLUMNS).eqNullSafe(F.col("_trip"))))
        added = changed.withColumn("revision", F.coalesce(F.col("_revision") + 1, F.lit(0).cast("bigint")))
        # Base trips stay out of the join, where their missing keys would meet in one task.
        base = given.where(F.col("feed_offset").isNull()).withColumn("revision", F.lit(None).cast("bigint"))
        columns = _TRIPS.fieldNames()
        new = self.tables.write(added.select(*columns).unionByName(base.select(*columns)), "trips", attempt)
        retired = self.tables.write(new.where(F.col("revision") > 0)
                                    .select("feed_offset", (F.col("revision") - 1).alias("revision")), "retired", attempt)
        links = linking.links_touching(new, held.join(retired, list(_KEY), "left_anti"), keep=_KEY)
        links = self.tables.write(linking.link_distances(links.withColumn("gap_seconds", linking.link_gap_seconds()))
                                  .select(*_LINKS.fieldNames()), "links", attempt)
        changes = _hourly(new, links, 1)
        if not retired.isEmpty():
            dropped = self._links()
            ends = [dropped.join(retired.toDF(*keys), keys, "left_semi") for keys in ([f"{end}_{c}" for c in _KEY] for end in ("from", "to"))]
            # A link between two replaced trips goes once.
            both = ends[1].join(retired.toDF("from_feed_offset", "from_revision"), ["from_feed_offset", "from_revision"], "left_anti")
            changes = changes.unionByName(_hourly(held.join(retired, list(_KEY), "left_semi"), ends[0].unionByName(both.select(*dropped.columns)), -1))
        totals = changes.groupBy("hour").agg(F.sum("trips").alias("trips"), F.sum("links").alias("links"))
        self.tables.write(totals.select(F.lit(attempt).alias("merge"), "hour", "trips", "links"), "hours", attempt)
        self.tables.commit(attempt, attempt)
        return attempt


def merge_counts(store: LinkStore) -> DataFrame:
    """One row: trips, links, links with both ends merged from the feed, links with one end from it."""
    trip_row = store.trips().agg(F.count(F.lit(1)).alias("trips"))
    from_feed = F.col("from_offset").isNotNull()
    to_feed = F.col("to_offset").isNotNull()
    link_row = store.links().agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(from_feed & to_feed).alias("links_within_increment"),
        F.count_if(from_feed != to_feed).alias("links_across"),
    )
    return trip_row.crossJoin(link_row)


def _merged_feed(spark: SparkSession, folder: str) -> tuple[LinkStore, DataFrame]:
    """A new store of the clean batch trips and the loaded feed records, and the whole feed with the status of each record."""
    store = LinkStore(spark, run_dir(spark, "link_store"))
    store.merge(clean_trip_table(spark, folder).select(F.lit(None).cast("bigint").alias("feed_offset"), *TRIP_COLUMNS))
    # The merges and the backfill read the statuses several times.
    classified = write_parquet(feed.classify_feed(read_table(spark, folder, "trip_feed")), run_dir(spark, "feed_status"))
    store.merge(feed.trip_shape(classified.where(F.col("status") == "loaded")))
    return store, classified


def link_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean batch trips, merge the loaded feed records twice, and report the counts.

    The second merge of the same records shows the merge is idempotent: it
    finds every key already held and adds nothing.
    """
    store, classified = _merged_feed(spark, folder)
    store.merge(feed.trip_shape(classified.where(F.col("status") == "loaded")))
    return merge_counts(store)


def release_late(store: LinkStore, classified: DataFrame) -> str:
    """Merge the records of a feed that were held back only because they came late; returns the merge's name.

    ``classified`` is a feed with the status of each record. Late records
    that break a cleaning rule stay out. Records already released add nothing.
    """
    return store.merge(feed.trip_shape(classified.where((F.col("status") == "late") & clean_condition())))


def late_trip_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Release the clean late records of the feed into the trip and link tables; the hours that change, before and after."""
    store, classified = _merged_feed(spark, folder)
    return store.hours(release_late(store, classified))

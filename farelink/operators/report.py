"""Reports over trips and links: counts, gap statistics, samples and histograms.

Each report is a single lazy aggregate where possible, so Catalyst fuses
the measures into one pass with partial (map-side) aggregation, and hot
groups are combined before any shuffle.

Reports that only count or average links take either links or the link
events of ``link_events``, where ``pairs`` tells how many links a row stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.functions.timegap import gap_seconds
from farelink.operators.linking import DROPOFF_EVENT, PICKUP_EVENT, link_distance_m, link_gap_seconds, same_location
from farelink.operators.ordering import first_n, with_global_rank
from farelink.schema import LINK_COLUMNS, TRIP_COLUMNS

# The measures of a link summary, after the number of trips.
LINK_MEASURES = ("links", "same_location_links", "gap_count", "gap_mean", "gap_stddev", "gap_max", "gap_min")

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_hour_start(t: Column) -> Column:
    """The UTC hour holding ``t``, independent of the session time zone."""
    us = F.unix_micros(t)
    return F.timestamp_micros(F.floor(us / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_hour_of_day(t: Column) -> Column:
    """Hour of the UTC day, 0–23."""
    return F.pmod(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(t: Column) -> Column:
    """The UTC calendar date of ``t``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def trip_count(trips: DataFrame) -> DataFrame:
    """One row: ``trips``, the number of rows."""
    return trips.agg(F.count(F.lit(1)).alias("trips"))


def link_pairs_held(links: DataFrame) -> Column:
    """How many links a row stands for."""
    return F.col("pairs") if "pairs" in links.columns else F.lit(1)


def link_count_columns(links: DataFrame) -> list[Column]:
    """Aggregates ``links`` and ``same_location_links``."""
    pairs = link_pairs_held(links)
    return [
        F.coalesce(F.sum(pairs), F.lit(0)).alias("links"),
        F.coalesce(F.sum(F.when(same_location(links), pairs)), F.lit(0)).alias("same_location_links"),
    ]


def link_counts(links: DataFrame) -> DataFrame:
    """One row: ``links`` and ``same_location_links``."""
    return links.agg(*link_count_columns(links))


def weighted_mean(value: Column, pairs: Column) -> Column:
    """Mean of ``value``, each counted ``pairs`` times; NULL values do not count."""
    return F.sum(value.cast("double") * pairs) / F.sum(F.when(value.isNotNull(), pairs))


def gap_stat_columns(gap: Column, pairs: Column) -> list[Column]:
    """Count, mean, population deviation, max and min of ``gap``, each counted ``pairs`` times."""
    n = F.sum(F.when(gap.isNotNull(), pairs))
    total = F.sum(gap.cast("double") * pairs)
    squares = F.sum(gap.cast("double") * gap * pairs)
    # Gaps are whole seconds, so the difference is exact and cannot dip below zero but by rounding of huge sums.
    spread = F.sqrt(F.greatest(n * squares - total * total, F.lit(0.0))) / n
    return [
        F.coalesce(n, F.lit(0)).alias("gap_count"),
        weighted_mean(gap, pairs).alias("gap_mean"),
        spread.alias("gap_stddev"),
        F.max(gap).alias("gap_max"),
        F.min(gap).alias("gap_min"),
    ]


def same_location_gap_columns(links: DataFrame) -> list[Column]:
    """The gap statistics of the same-location links."""
    return gap_stat_columns(_same_gap(links), link_pairs_held(links))


def _same_gap(links: DataFrame) -> Column:
    return F.when(same_location(links), link_gap_seconds())


def gap_stats(links: DataFrame) -> DataFrame:
    """Count, mean, population deviation, max and min of whole-second gaps of same-location links."""
    return links.agg(*same_location_gap_columns(links))


def link_summary(trips: DataFrame, links: DataFrame) -> DataFrame:
    """The flagship one-row summary: trips, links, same-location links, gap statistics.

    The link measures are one fused aggregate over the links; the trip
    count is a second one-row aggregate, and the two single rows are
    joined.
    """
    link_row = links.agg(
        *link_count_columns(links),
        *same_location_gap_columns(links),
    )
    return trip_count(trips).crossJoin(link_row).select("trips", *LINK_MEASURES)


def link_order(links: DataFrame) -> list[Column]:
    """Link order: b's pickup time, a's dropoff time, then the other columns of b and a."""
    to_rest = ["to_pickup_lat", "to_pickup_lng", "to_dropoff_time", "to_dropoff_lat", "to_dropoff_lng",
               "to_passengers", "to_distance"]
    from_rest = ["from_pickup_time", "from_pickup_lat", "from_pickup_lng", "from_dropoff_lat",
                 "from_dropoff_lng", "from_passengers", "from_distance"]
    return [F.col(c).asc_nulls_first() for c in ["to_pickup_time", "from_dropoff_time", *to_rest, *from_rest]]


def first_same_location_links(links: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` same-location links in link order, ranked 1..n."""
    same = links.where(same_location(links)).select(*LINK_COLUMNS)
    return first_n(same, link_order(same), n).select("rank", *LINK_COLUMNS)


def first_link_diffs(links: DataFrame, n: int = 100) -> DataFrame:
    """Gap seconds and great-circle metres of the first ``n`` links in link order."""
    return link_diffs(first_n(links.select(*LINK_COLUMNS), link_order(links), n), "rank")


def link_diffs(links: DataFrame, *keep: str) -> DataFrame:
    """Gap seconds and great-circle metres of each link, after the ``keep`` columns."""
    return links.select(*keep, link_gap_seconds().alias("gap_seconds"), link_distance_m().alias("distance_m"))


def trip_order(by: str, prefix: str = "") -> list[Column]:
    """The columns, named with ``prefix``, that put trips in a total order by ``by`` time ('dropoff' or 'pickup')."""
    other = "pickup" if by == "dropoff" else "dropoff"
    keys = [f"{by}_time", f"{other}_time", "dropoff_lat", "dropoff_lng", "pickup_lat", "pickup_lng", "passengers", "distance"]
    return [F.col(f"{prefix}{k}") for k in keys]


def sort_trips(trips: DataFrame, by: str = "dropoff") -> DataFrame:
    """All trips in a total order by ``by`` time ('dropoff' or 'pickup'), with consecutive ranks."""
    if by not in ("dropoff", "pickup"):
        raise ValueError("by must be 'dropoff' or 'pickup'")
    ranked = with_global_rank(trips.select(*TRIP_COLUMNS), [c.asc_nulls_first() for c in trip_order(by)])
    return ranked.select("rank", *TRIP_COLUMNS)


def gap_histogram(links: DataFrame) -> DataFrame:
    """Links and same-location links per whole-second gap."""
    return links.groupBy(link_gap_seconds().alias("gap_seconds")).agg(*link_count_columns(links))


def gaps_by_distance_band(links: DataFrame, width_m: int = 5) -> DataFrame:
    """Link counts and gap statistics per band of ``width_m`` great-circle metres, named by its lower edge ``band_m``."""
    band = (F.floor(link_distance_m() / width_m) * width_m).cast("int")
    return links.groupBy(band.alias("band_m")).agg(
        *link_count_columns(links), *gap_stat_columns(link_gap_seconds(), link_pairs_held(links))).drop("gap_count")


def top_link_points(links: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` exact dropoff points with the most links leaving them.

    The group-by is partially aggregated on the map side, so a point that
    holds a large share of all links costs one row per task before the
    shuffle.
    """
    per_point = links.groupBy(
        F.col("from_dropoff_lat").alias("lat"), F.col("from_dropoff_lng").alias("lng")
    ).agg(
        *link_count_columns(links),
        weighted_mean(link_gap_seconds(), link_pairs_held(links)).alias("mean_gap_seconds"),
    )
    order = [F.col("links").desc(), F.col("lat").asc(), F.col("lng").asc()]
    return first_n(per_point, order, n).select("rank", "lat", "lng", "links", "same_location_links",
                                               "mean_gap_seconds")


def link_distance_stats(links: DataFrame) -> DataFrame:
    """Count, zero-distance count, mean, max and min great-circle metres over links."""
    d, pairs = link_distance_m(), link_pairs_held(links)
    return links.agg(
        F.coalesce(F.sum(pairs), F.lit(0)).alias("links"),
        F.coalesce(F.sum(F.when(d == 0, pairs)), F.lit(0)).alias("zero_distance_links"),
        weighted_mean(d, pairs).alias("mean_m"),
        F.max(d).alias("max_m"),
        F.min(d).alias("min_m"),
    )


def _with_links(events: DataFrame, side: str, columns: tuple[str, ...], per_event: DataFrame) -> DataFrame:
    """``events`` with what ``per_event``, keyed by ``<side>_<column>``, holds for them, if anything."""
    on = [F.col(c).eqNullSafe(F.col(f"{side}_{c}")) for c in columns]
    return events.join(per_event, on, "left").drop(*[f"{side}_{c}" for c in columns])


def link_degree_histogram(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Per side ('out', 'in') and degree, the number of trip rows with that many links.

    The links leaving a trip depend only on the time and point of its
    dropoff, those reaching it on its pickup. The links of an event that c
    trips share number c · degree.
    """
    def side(name: str, end: str, columns: tuple[str, ...]) -> DataFrame:
        events = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("_trips"))
        linked = links.groupBy(*[f"{end}_{c}" for c in columns]).agg(F.sum(link_pairs_held(links)).alias("_links"))
        degree = (F.coalesce(F.col("_links"), F.lit(0)) / F.col("_trips")).cast("bigint")
        return _with_links(events, end, columns, linked).groupBy(F.lit(name).alias("side"), degree.alias("degree")).agg(
            F.sum("_trips").alias("trips"))

    return side("out", "from", DROPOFF_EVENT).unionByName(side("in", "to", PICKUP_EVENT))


def with_followed(trips: DataFrame, links: DataFrame) -> DataFrame:
    """``trips``, which hold the dropoff's time and point, with ``followed``: whether a link leaves the dropoff."""
    left = links.select(*[f"from_{c}" for c in DROPOFF_EVENT]).distinct().withColumn("_followed", F.lit(True))
    return (_with_links(trips, "from", DROPOFF_EVENT, left)
            .withColumn("followed", F.coalesce("_followed", F.lit(False))).drop("_followed"))


def followon_rate_by_hour(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Per UTC hour of day of dropoff: trips, trips followed by a link, and the rate."""
    events = trips.groupBy(*DROPOFF_EVENT).agg(F.count(F.lit(1)).alias("_trips"))
    return (
        with_followed(events, links).groupBy(utc_hour_of_day(F.col("dropoff_time")).alias("hour"))
        .agg(
            F.sum("_trips").alias("trips"),
            F.sum(F.when(F.col("followed"), F.col("_trips")).otherwise(0)).alias("followed"),
        )
        .withColumn("rate", F.col("followed") / F.col("trips"))
    )


def first_followon_pickup(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Per a trip value: candidates, earliest follow-on pickup, its gap, and whether it is same-location.

    Found once per dropoff event and then given to the trips that share it.
    ``min(struct(time, not same))`` finds the earliest time and, among the
    links at that time, prefers a same-location one, in one aggregate.
    """
    first = F.min(F.struct(F.col("to_pickup_time").alias("t"), (~same_location(links)).alias("other")))
    event = [f"from_{c}" for c in DROPOFF_EVENT]
    per_event = links.groupBy(*event).agg(F.sum(link_pairs_held(links)).alias("_links"), first.alias("_first"))
    copies = trips.groupBy(*[F.col(c).alias(f"from_{c}") for c in TRIP_COLUMNS]).agg(F.count(F.lit(1)).alias("_copies"))
    shared = trips.groupBy(*[F.col(c).alias(f"from_{c}") for c in DROPOFF_EVENT]).agg(F.count(F.lit(1)).alias("_trips"))
    return (
        copies.join(per_event.join(shared, event), event)
        .select(
            *[f"from_{c}" for c in TRIP_COLUMNS],
            (F.col("_links") / F.col("_trips") * F.col("_copies")).cast("bigint").alias("candidates"),
            F.col("_first.t").alias("first_pickup_time"),
            gap_seconds(F.col("from_dropoff_time"), F.col("_first.t")).alias("first_gap_seconds"),
            (~F.col("_first.other")).alias("same_location"),
        )
    )


def daily_link_summary(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Per UTC day: trips picked up, links by b's pickup day, same-location links and their gaps."""
    day_trips = trips.groupBy(utc_date(F.col("pickup_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"))
    day_links = links.groupBy(utc_date(F.col("to_pickup_time")).alias("day")).agg(
        *link_count_columns(links), *same_location_gap_columns(links))
    return day_trips.join(day_links, "day", "full").select(
        "day",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("same_location_links", F.lit(0)).cast("bigint").alias("same_location_links"),
        "gap_mean",
        "gap_stddev",
    )

"""Merging trips into the store: new, unchanged and changed records."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelink.functions.geo import delta_degrees
from farelink.operators import linking
from farelink.operators.report import utc_hour_start
from farelink.plans.link_store import LinkStore
from farelink.schema import LINK_COLUMNS, TRIP_COLUMNS
from helpers import bag, trip, trips_df

LAT, LNG = 40.75, -73.99
STEP = delta_degrees(20.0) / 2


def _trips(spark, offset, shifts):
    """Made-up trips at one stand; a keyed trip has the offset ``offset`` plus its place."""
    rows = [trip(s, LAT, LNG + i % 3 * STEP, s + 30, LAT, LNG, i) for i, s in enumerate(shifts)]
    key = F.lit(None) if offset is None else F.col("passengers") + offset
    return trips_df(spark, rows).withColumn("feed_offset", key.cast("bigint"))


def _check(store, *parts):
    want = parts[0]
    for part in parts[1:]:
        want = want.unionByName(part)
    links = linking.link_trips(want.select(*TRIP_COLUMNS)).collect()
    assert bag(store.trips().select(*TRIP_COLUMNS).collect()) == bag(want.select(*TRIP_COLUMNS).collect())
    assert bag(store.links().select(*LINK_COLUMNS).collect()) == bag(links) and links


def _check_hours(store, merge, before):
    """Hourly figures are counts of the tables, and a merge names just the hours it changed."""
    def counts(rows, time):
        return {r.hour: r["count"] for r in rows.groupBy(utc_hour_start(F.col(time)).alias("hour")).count().collect()}

    trips, links = counts(store.trips(), "pickup_time"), counts(store.links(), "to_pickup_time")
    now = {r.hour: (r.trips, r.links) for r in store.hours().collect()}
    assert now == {h: (n, links.get(h, 0)) for h, n in trips.items()}
    changed = {r.hour: (r.trips_before, r.links_before, r.trips_after, r.links_after) for r in store.hours(merge).collect()}
    assert changed == {h: (*before.get(h, (0, 0)), *n) for h, n in now.items() if before.get(h) != n}
    return now


def test_merges_restate_the_hours_they_change(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path / "store"))
    before = _check_hours(store, store.merge(_trips(spark, None, [0, 20, 40, 7200, 9000])), {})
    late = _trips(spark, 100, [35, 7230, 20000])
    before = _check_hours(store, store.merge(late), before)
    assert store.hours(store.merge(late)).count() == 0
    # Two trips that were linked to each other are replaced together.
    _check_hours(store, store.merge(_trips(spark, 100, [60, 7300, 20000])), before)


def test_merges_add_replace_and_repeat(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path / "store"))
    base, first = _trips(spark, None, [0, 20, 40]), _trips(spark, 100, [10, 35, 60])
    store.merge(base)
    store.merge(first)
    _check(store, base, first)
    store.merge(first)
    _check(store, base, first)
    # One changed record, then the same key changed again.
    for shift in (5, 50):
        changed = _trips(spark, 100, [10, shift, 60])
        store.merge(changed)
        _check(store, base, changed)

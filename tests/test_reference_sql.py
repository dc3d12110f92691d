"""Every query with reference SQL returns what DuckDB returns over the same tables.

The reference SQL uses a plain inequality join for links, so it checks the
cell-bucketed plan against an independent statement of the link rule.
Metre columns come from acos near 1, where math libraries differ in the
last digits, so they are compared to 5 cm; everything else to 6 places.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from farelink.plans import cleanup, jobs, link_reports, link_store, stream_reports, trip_reports
from farelink.plans.reference_sql import reference_sql
from helpers import _norm

TABLES = ["taxi_trips", "trip_feed", "trip_csv_lines", "time_ranges", "search_boxes", "link_tolerances"]

QUERIES = {
    "trip_link_report": jobs.trip_link_report,
    "trip_table_build": jobs.build_trip_table,
    "stream_trip_ingest": stream_reports.stream_trip_ingest,
    "stream_feed_dedup": stream_reports.stream_feed_dedup,
    "stream_quarantine": stream_reports.stream_quarantine,
    "stream_link_feed": stream_reports.stream_link_feed,
    "stream_hourly_link_counts": stream_reports.stream_hourly_link_counts,
    "stream_link_summary": stream_reports.stream_link_summary,
    "stream_pickup_stand_counts": stream_reports.stream_pickup_stand_counts,
    "feed_lateness_report": stream_reports.feed_lateness_report,
    "stream_csv_ingest": stream_reports.stream_csv_ingest,
    "link_upsert_merge": link_store.link_upsert_merge,
    "late_trip_backfill": link_store.late_trip_backfill,
    "shared_ride_candidates": trip_reports.shared_ride_candidates,
    "pickup_lag_profile": link_reports.pickup_lag_profile,
    "box_trip_flows": trip_reports.box_trip_flows,
    "taxis_in_use_by_hour": trip_reports.hourly_taxis_in_use,
    "duplicate_trip_cleanup": cleanup.duplicate_trip_cleanup,
    "link_table_build": jobs.build_link_table,
    "trip_folder_export": jobs.export_trip_folder,
    "valid_latitude": trip_reports.valid_pickup_latitude,
    "valid_longitude": trip_reports.valid_pickup_longitude,
    "clean_trips": trip_reports.clean_raw_trips,
    "to_trips": trip_reports.reshaped_trips,
    "constraint_violations": trip_reports.invariant_violations,
    "invalid_row_counts": trip_reports.rejected_row_counts,
    "duplicate_trip_report": trip_reports.repeated_raw_records,
    "search_windows": trip_reports.trip_search_windows,
    "with_interval": trip_reports.trips_with_interval,
    "with_box": trip_reports.trips_with_box,
    "within_interval": trip_reports.trips_within_ranges,
    "within_box": trip_reports.trips_within_boxes,
    "pickup_range": trip_reports.trips_in_pickup_range,
    "sort_trips": trip_reports.trips_by_dropoff,
    "trip_count": trip_reports.cleaned_trip_count,
    "window_envelopes": trip_reports.hourly_window_envelopes,
    "candidate_pickups": link_reports.range_candidates,
    "union_pickup_ranges": link_reports.range_slices,
    "link_trips": link_reports.default_links,
    "same_location_links": link_reports.same_location_links,
    "link_gaps": link_reports.links_with_gaps,
    "link_distances": link_reports.links_with_distances,
    "link_counts": link_reports.default_link_counts,
    "gap_stats": link_reports.same_location_gap_stats,
    "link_summary": link_reports.summary,
    "first_same_location_links": link_reports.first_same_location,
    "first_link_diffs": link_reports.first_diffs,
    "gap_histogram": link_reports.gap_histogram,
    "top_link_points": link_reports.busiest_link_points,
    "link_distance_stats": link_reports.distance_stats,
    "link_degree_histogram": link_reports.degree_histogram,
    "followon_rate_by_hour": link_reports.hourly_followon_rate,
    "first_followon_pickup": link_reports.earliest_followon,
    "daily_link_summary": link_reports.daily_summary,
    "range_link_summary": link_reports.per_range_summary,
    "box_pickup_counts": link_reports.per_box_counts,
    "link_gap_by_distance_band": link_reports.gaps_by_distance,
    "link_summary_by_tolerance": link_reports.per_tolerance_summary,
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _sorted(rows, metres):
    def key(r):
        return tuple((0, "") if x is None else (1, str(x)) for i, x in enumerate(r) if i not in metres)
    return sorted(rows, key=key)


def _same(got, want, metres) -> bool:
    if len(got) != len(want):
        return False
    for g, w in zip(got, want):
        for i, (a, b) in enumerate(zip(g, w)):
            if i in metres and a is not None and b is not None and not isinstance(a, str):
                if abs(a - b) > 0.05:
                    return False
            elif a != b:
                return False
    return True


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in QUERIES if reference_sql(n) is not None))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.exists(os.path.join(folder, "taxi_trips.parquet")):
        pytest.skip(f"no {folder_name} tables")
    df = QUERIES[name](spark, folder)
    con = _duck(folder)
    result = con.execute(reference_sql(name))
    want_columns = [d[0] for d in result.description]
    want_rows = result.fetchall()
    assert df.columns == want_columns
    metres = {i for i, c in enumerate(df.columns) if c.endswith("_m")}
    got = _sorted([tuple(_norm(x) for x in r) for r in df.collect()], metres)
    want = _sorted([tuple(_norm(x) for x in r) for r in want_rows], metres)
    assert _same(got, want, metres), f"{name}: spark {len(got)} rows, duckdb {len(want)} rows"

"""The feed stream over several micro-batches, stopped and restarted, equals the batch definition."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelink.operators import linking, report
from farelink.streaming import feed
from helpers import bag


@pytest.fixture(scope="module")
def feed_path(data_root):
    return os.path.join(data_root, "sf0.01", "trip_feed.parquet")


@pytest.fixture(scope="module")
def feed_table(feed_path):
    return pq.read_table(feed_path)


def _land(table, folder, parts, which):
    """Write the chosen offset-ordered slices of the feed as files in the landing folder."""
    offsets = table.column("feed_offset")
    top = pc.max(offsets).as_py() + 1
    for k in which:
        lo, hi = top * k // parts, top * (k + 1) // parts
        piece = table.filter(pc.and_(pc.greater_equal(offsets, lo), pc.less(offsets, hi)))
        pq.write_table(piece, os.path.join(folder, f"feed-{k:03d}.parquet"))


def _check_against_batch(spark, out, whole):
    """Everything the stream wrote equals the batch definition over the whole feed."""
    classified = feed.classify_feed(whole)
    want_status = bag(classified.select("feed_offset", "status").collect())
    got_status = bag(feed.loaded_trips(spark, out).select("feed_offset", F.lit("loaded")).collect()
                     + feed.quarantine(spark, out).collect())
    assert got_status == want_status
    assert sum(1 for _, s in want_status if s == "resend") > 0

    loaded = feed.trip_shape(classified.where("status = 'loaded'"))
    links = linking.link_trips(loaded, keep=("feed_offset",))
    want_links = bag(links.select("from_feed_offset", "to_feed_offset", linking.link_gap_seconds()).collect())
    got_links = bag(feed.feed_links(spark, out).select("from_offset", "to_offset", "gap_seconds").collect())
    assert got_links == want_links
    assert bag(feed.link_summary(spark, out).collect()) == bag(report.link_summary(loaded, links).collect())
    hours = links.groupBy(report.utc_hour_start(F.col("to_pickup_time"))).agg(
        F.count("*"), F.count_if(linking.same_location(links)), F.sum(linking.link_gap_seconds()))
    assert bag(feed.hourly_link_counts(spark, out).collect()) == bag(hours.collect())


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0]])
def test_stream_with_restart_equals_batch(spark, feed_table, feed_path, tmp_path, order):
    landing = tmp_path / "landing"
    landing.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    # Each run resumes after the committed batches of the one before.
    for part in order:
        _land(feed_table, str(landing), 4, [part])
        feed.FeedJob(out).run(feed.feed_stream(spark, str(landing)), checkpoint).awaitTermination()
    _check_against_batch(spark, out, spark.read.parquet(feed_path))


def test_a_batch_stopped_before_its_commit_runs_again(spark, feed_path, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    whole = spark.read.parquet(feed_path)
    job = feed.FeedJob(out)
    job.process(whole.where("feed_offset % 2 = 0"), 0)
    before = feed.loaded_trips(spark, out).count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(feed.CommittedTables, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            job.process(whole.where("feed_offset % 2 = 1"), 1)
    assert feed.loaded_trips(spark, out).count() == before
    job.process(whole.where("feed_offset % 2 = 1"), 1)
    _check_against_batch(spark, out, whole)


def test_a_batch_of_resends_and_a_file_landing_again_add_nothing(spark, feed_path, tmp_path):
    out = str(tmp_path / "out")
    whole = spark.read.parquet(feed_path)
    job = feed.FeedJob(out)
    job.process(whole, 0)
    job.process(feed.classify_feed(whole).where("status = 'resend'"), 1)
    job.process(whole, 2)
    _check_against_batch(spark, out, whole)


def test_rerunning_a_batch_leaves_one_copy(spark, feed_path, tmp_path):
    out = str(tmp_path / "out")
    whole = spark.read.parquet(feed_path).where("feed_offset < 500")
    job = feed.FeedJob(out)
    job.process(whole, 0)
    once = bag(feed.loaded_trips(spark, out).collect())
    job.process(whole, 0)
    assert bag(feed.loaded_trips(spark, out).collect()) == once
    assert feed.link_summary(spark, out).first().trips == sum(once.values())


def test_a_file_that_lands_twice_in_one_batch_loads_once(spark, data_root, tmp_path):
    whole = spark.read.parquet(f"{data_root}/sf0.001/trip_feed.parquet")
    feed.FeedJob(str(tmp_path), find_links=False).process(whole.union(whole), 0)
    want = feed.classify_feed(whole).where("status = 'loaded'").select("feed_offset")
    assert bag(feed.loaded_trips(spark, str(tmp_path)).select("feed_offset").collect()) == bag(want.collect())


def test_waiting_files_are_taken_together_and_stored_in_few_files(spark, feed_table, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(feed_table, str(landing), 6, range(6))
    out = str(tmp_path / "out")
    feed.FeedJob(out, find_links=False).run(feed.feed_stream(spark, str(landing)), str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(f"{out}/commits").count() == 1
    stored = spark.read.parquet(f"{out}/arrivals")
    assert stored.count() == feed_table.num_rows
    assert len(stored.inputFiles()) == stored.select("dropoff_date").distinct().count()


def test_rows_are_prepared_once_to_find_first_arrivals(spark, feed_path):
    rows = spark.read.parquet(feed_path).dropDuplicates(["feed_offset"])
    marked = feed.mark_first_arrivals(rows)
    assert marked.where("_first").count() == rows.select(*feed.RAW_COLUMNS).distinct().count()
    marked.collect()
    assert "ReusedExchange" in marked._jdf.queryExecution().executedPlan().toString()


def test_the_first_batch_looks_for_no_earlier_trips(spark, data_root, tmp_path, monkeypatch):
    held, links_touching = [], feed.links_touching
    monkeypatch.setattr(feed, "links_touching", lambda new, old, *a, **b: held.append(old) or links_touching(new, old, *a, **b))
    whole = spark.read.parquet(f"{data_root}/sf0.001/trip_feed.parquet")
    job = feed.FeedJob(str(tmp_path))
    job.process(whole.where("feed_offset % 2 = 0"), 0)
    job.process(whole.where("feed_offset % 2 = 1"), 1)
    assert held[0] is None and held[1] is not None

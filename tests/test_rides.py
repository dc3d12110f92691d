"""Shared rides, quantiles and trip durations, each against a plain version. All rows are made up for the test."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from farelink.functions.geo import delta_degrees
from farelink.operators import durations, quantiles, rides
from farelink.plans.trip_reports import clean_trip_table
from helpers import bag, trip, trips_df

LAT, LNG = 40.75, -73.99


def _key(t):
    order = (0, 3, 4, 5, 1, 2, 6, 7)
    return tuple((t[i] is not None, math.inf if isinstance(t[i], float) and math.isnan(t[i]) else t[i]) if t[i] is not None else (False,) for i in order)


@pytest.mark.parametrize("max_cell_rows", [3, 20_000])
def test_shared_rides_equal_all_pairs(spark, max_cell_rows):
    rng, step = random.Random(3), delta_degrees(200.0)
    rows = []
    for _ in range(150):
        start, places = rng.choice([0, 100, 299, 300, 301, 450.5, 900]), [step * rng.choice([0, 0, 0.5, 1, 2]) for _ in range(4)]
        rows.append(trip(start, LAT + places[0], LNG + places[1], start + 600, LAT + places[2], LNG + places[3],
                         rng.choice([None, 1]), rng.choice([1.0, float("nan")])))
    rows += rows[:20]
    found = rides.shared_rides(trips_df(spark, rows, 5), max_cell_rows=max_cell_rows, hot_cell_sample=1.0).collect()
    distinct = sorted({_key(r): r for r in rows}.values(), key=_key)
    want = [(*a, *b) for i, a in enumerate(distinct) for b in distinct[i + 1:]
            if (b[0] - a[0]).total_seconds() < 300 and all(a[c] - step <= b[c] <= a[c] + step for c in (1, 2, 4, 5))]
    assert bag(found) == bag(want) and len(want) > 100
    assert rides.shared_rides(trips_df(spark, rows), 0).count() == 0


def test_medians_of_groups_of_any_size(spark):
    rng = random.Random(8)
    groups = {1: [5], 2: [-3, 4], 3: [rng.randrange(-10**16, 10**16) for _ in range(999)],
              4: [rng.choice([-1, 0, 1, 2**21, 2**42, -(2**42)]) for _ in range(500)], 5: [7] * 40 + [9] * 40}
    rows = [(k, v) for k, values in groups.items() for v in values]
    counts = spark.createDataFrame(rows, "k int, value bigint").groupBy("k", "value").agg(F.count("*").alias("n"))
    found = {r.k: (r.rows, r.median) for r in quantiles.medians(counts, ["k"]).collect()}
    assert found == {k: (len(v), pytest.approx(median(v))) for k, v in groups.items()}
    ranks = spark.createDataFrame([(4, 1), (4, 500), (4, 501), (9, 1)], "k int, rank bigint")
    assert {r.rank: r.value for r in quantiles.values_at_ranks(counts, ranks, ["k"]).collect()} == {1: -(2**42), 500: 2**42}


def test_saved_model_predicts_later_trips(spark, data_root, tmp_path):
    trips = clean_trip_table(spark, f"{data_root}/sf0.01").where("dropoff_time > pickup_time").cache()
    early, late = durations.split_by_pickup(trips)
    times = sorted(r[0] for r in trips.select("pickup_time").collect())
    cut = times[math.ceil(len(times) * 0.8) - 1]
    assert early.agg(F.max("pickup_time")).first()[0] == cut and late.count() == sum(t > cut for t in times)

    model = durations.train_durations(early)
    model.save(str(tmp_path / "model"))
    rows, again = (durations.predict_durations(m, late).collect() for m in (model, PipelineModel.load(str(tmp_path / "model"))))
    assert bag(rows) == bag(again)
    taken = [(r.dropoff_time - r.pickup_time).total_seconds() for r in rows]
    guess = median((r.dropoff_time - r.pickup_time).total_seconds() for r in early.select("pickup_time", "dropoff_time").collect())
    assert median(abs(t - r.predicted_seconds) for t, r in zip(taken, rows)) <= 0.45 * median(abs(t - guess) for t in taken)
    # Neither the metered distance nor the end of the trip is known at pickup.
    changed = late.withColumns({"distance": F.lit(1.0), "dropoff_time": F.col("pickup_time") + F.expr("interval 1 second")})
    by_start = defaultdict(set)
    for r in [*rows, *durations.predict_durations(model, changed).collect()]:
        by_start[r[:3] + r[4:7]].add(r.predicted_seconds)
    assert all(len(v) == 1 and 0 < min(v) < math.inf for v in by_start.values())

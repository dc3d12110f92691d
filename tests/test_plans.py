"""Plan shape: cleaning filters reach the Parquet scan and only used columns are read."""

from __future__ import annotations

import os

from farelink.plans import link_reports
from farelink.plans.trip_reports import clean_trip_table


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_clean_trips_push_coordinate_bounds_and_prune_columns(spark, small_dir):
    plan = _formatted(clean_trip_table(spark, small_dir))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    for bound in ("GreaterThanOrEqual(pickup_latitude,-90.0)", "LessThanOrEqual(dropoff_longitude,180.0)",
                  "Not(EqualTo(pickup_longitude,0.0))"):
        assert bound in pushed
    # NaN distances pass the rule, so the distance test must stay above the scan.
    assert "trip_distance" not in pushed
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert schema.split("struct<", 1)[1].count(",") == 7 and "fare_amount" not in schema


def test_summary_plan_has_an_equi_join_and_no_python(spark, small_dir):
    plan = _formatted(link_reports.summary(spark, small_dir))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "Python" not in plan and "CartesianProduct" not in plan

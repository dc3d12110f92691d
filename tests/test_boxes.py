"""Points in boxes of every size, with the boxes broadcast or shuffled."""

from __future__ import annotations

import pytest

from farelink.operators.joins import point_in_boxes

BOXES = [
    (1, -90.0, -180.0, 90.0, 180.0), (2, -1e9, -1e9, 1e9, 1e9), (3, 40.7, -74.0, 40.7, -74.0),
    (4, 40.70, -74.01, 40.71, -74.0), (5, 40.0, -75.0, 41.5, -73.0), (6, 41.0, -74.0, 40.0, -73.0),
    (7, None, -74.0, 41.0, -73.0), (8, 40.705, -74.005, 40.7051, -73.9), (9, 0.0, 0.0, 0.01, 0.01),
]
POINTS = [(40.7, -74.0), (40.705, -74.005), (40.71, -74.01), (41.5, -73.0), (0.0, 0.0), (0.01, 0.01), (-90.0, 180.0),
          (400.0, -500.0), (40.7051, -73.95), (None, -74.0), (float("nan"), -74.0)]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_every_box_finds_its_points(spark, max_broadcast_rows):
    boxes = spark.createDataFrame(
        BOXES, "box_id int, lower_lat double, lower_lng double, upper_lat double, upper_lng double")
    points = spark.createDataFrame(POINTS, "lat double, lng double")
    got = point_in_boxes(points, boxes, "lat", "lng", max_broadcast_rows=max_broadcast_rows).collect()
    want = [(lat, lng, b) for lat, lng in POINTS for b, y0, x0, y1, x1 in BOXES
            if lat is not None and y0 is not None and y0 <= lat <= y1 and x0 <= lng <= x1]
    assert sorted(map(tuple, got)) == sorted(want)

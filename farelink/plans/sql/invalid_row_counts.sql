WITH f AS (
  SELECT NOT coalesce(trip_distance > 0 OR isnan(trip_distance), false) AS distance,
         NOT coalesce(tpep_pickup_datetime <> tpep_dropoff_datetime, false) AS same_time,
         NOT coalesce(pickup_latitude <> 0 AND NOT isnan(pickup_latitude) AND pickup_latitude BETWEEN -90 AND 90, false) AS pickup_latitude,
         NOT coalesce(pickup_longitude <> 0 AND NOT isnan(pickup_longitude) AND pickup_longitude BETWEEN -180 AND 180, false) AS pickup_longitude,
         NOT coalesce(dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude) AND dropoff_latitude BETWEEN -90 AND 90, false) AS dropoff_latitude,
         NOT coalesce(dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude) AND dropoff_longitude BETWEEN -180 AND 180, false) AS dropoff_longitude
  FROM taxi_trips
)
SELECT 'distance' AS rule, count(*) FILTER (WHERE distance) AS rows FROM f
UNION ALL SELECT 'same_time', count(*) FILTER (WHERE same_time) FROM f
UNION ALL SELECT 'pickup_latitude', count(*) FILTER (WHERE pickup_latitude) FROM f
UNION ALL SELECT 'pickup_longitude', count(*) FILTER (WHERE pickup_longitude) FROM f
UNION ALL SELECT 'dropoff_latitude', count(*) FILTER (WHERE dropoff_latitude) FROM f
UNION ALL SELECT 'dropoff_longitude', count(*) FILTER (WHERE dropoff_longitude) FROM f
UNION ALL SELECT 'clean', count(*) FILTER (WHERE NOT (distance OR same_time OR pickup_latitude OR pickup_longitude
                                                     OR dropoff_latitude OR dropoff_longitude)) FROM f
UNION ALL SELECT 'total', count(*) FROM f

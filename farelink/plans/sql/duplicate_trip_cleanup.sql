WITH raw_rows AS (SELECT *, row_number() OVER (PARTITION BY r) AS copy FROM taxi_trips r),
trips AS (
  SELECT copy, tpep_pickup_datetime AS pickup_time, pickup_latitude AS pickup_lat, pickup_longitude AS pickup_lng,
         tpep_dropoff_datetime AS dropoff_time, dropoff_latitude AS dropoff_lat, dropoff_longitude AS dropoff_lng
  FROM raw_rows
  WHERE (trip_distance > 0 OR isnan(trip_distance))
    AND tpep_pickup_datetime <> tpep_dropoff_datetime
    AND pickup_latitude <> 0 AND NOT isnan(pickup_latitude) AND pickup_latitude BETWEEN -90 AND 90
    AND dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude) AND dropoff_latitude BETWEEN -90 AND 90
    AND pickup_longitude <> 0 AND NOT isnan(pickup_longitude) AND pickup_longitude BETWEEN -180 AND 180
    AND dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude) AND dropoff_longitude BETWEEN -180 AND 180
),
figures AS (
  SELECT pickup_time AS t, 1 AS trip, 0 AS link, copy = 1 AS stays FROM trips
  UNION ALL
  SELECT b.pickup_time, 0, 1, a.copy = 1 AND b.copy = 1
  FROM trips a JOIN trips b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
)
SELECT make_timestamp(CAST(floor(epoch_us(t) / 3600000000) AS BIGINT) * 3600000000) AS hour,
       CAST(sum(trip) AS BIGINT) AS trips_before, CAST(coalesce(sum(trip) FILTER (WHERE stays), 0) AS BIGINT) AS trips_after,
       CAST(sum(link) AS BIGINT) AS links_before, CAST(coalesce(sum(link) FILTER (WHERE stays), 0) AS BIGINT) AS links_after
FROM figures GROUP BY ALL HAVING NOT bool_and(stays)

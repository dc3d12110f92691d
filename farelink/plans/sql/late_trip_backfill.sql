WITH {feed_links},
{clean_links},
all_trips AS (
  SELECT false AS released, pickup_time, pickup_lat, pickup_lng, dropoff_time, dropoff_lat, dropoff_lng FROM trips
  UNION ALL
  SELECT false, pickup_time, pickup_lat, pickup_lng, dropoff_time, dropoff_lat, dropoff_lng FROM feed_trips
  UNION ALL
  SELECT true, tpep_pickup_datetime, pickup_latitude, pickup_longitude, tpep_dropoff_datetime, dropoff_latitude, dropoff_longitude
  FROM feed_status
  WHERE status = 'late' AND (trip_distance > 0 OR isnan(trip_distance))
    AND tpep_pickup_datetime <> tpep_dropoff_datetime
    AND pickup_latitude <> 0 AND NOT isnan(pickup_latitude) AND pickup_latitude BETWEEN -90 AND 90
    AND dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude) AND dropoff_latitude BETWEEN -90 AND 90
    AND pickup_longitude <> 0 AND NOT isnan(pickup_longitude) AND pickup_longitude BETWEEN -180 AND 180
    AND dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude) AND dropoff_longitude BETWEEN -180 AND 180
),
figures AS (
  SELECT released, pickup_time AS t, 1 AS trip, 0 AS link FROM all_trips
  UNION ALL
  SELECT a.released OR b.released, b.pickup_time, 0, 1
  FROM all_trips a JOIN all_trips b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
)
SELECT make_timestamp(CAST(floor(epoch_us(t) / 3600000000) AS BIGINT) * 3600000000) AS hour,
       CAST(coalesce(sum(trip) FILTER (WHERE NOT released), 0) AS BIGINT) AS trips_before, CAST(sum(trip) AS BIGINT) AS trips_after,
       CAST(coalesce(sum(link) FILTER (WHERE NOT released), 0) AS BIGINT) AS links_before, CAST(sum(link) AS BIGINT) AS links_after
FROM figures GROUP BY ALL HAVING bool_or(released)

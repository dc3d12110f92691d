WITH {feed_links},
raw_clean AS (
  SELECT * FROM taxi_trips
  WHERE (trip_distance > 0 OR isnan(trip_distance))
    AND tpep_pickup_datetime <> tpep_dropoff_datetime
    AND pickup_latitude <> 0 AND NOT isnan(pickup_latitude) AND pickup_latitude BETWEEN -90 AND 90
    AND dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude) AND dropoff_latitude BETWEEN -90 AND 90
    AND pickup_longitude <> 0 AND NOT isnan(pickup_longitude) AND pickup_longitude BETWEEN -180 AND 180
    AND dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude) AND dropoff_longitude BETWEEN -180 AND 180
),
all_trips AS (
  SELECT NULL::BIGINT AS feed_offset, tpep_pickup_datetime AS pickup_time, pickup_latitude AS pickup_lat,
         pickup_longitude AS pickup_lng, tpep_dropoff_datetime AS dropoff_time, dropoff_latitude AS dropoff_lat,
         dropoff_longitude AS dropoff_lng
  FROM raw_clean
  UNION ALL
  SELECT feed_offset, pickup_time, pickup_lat, pickup_lng, dropoff_time, dropoff_lat, dropoff_lng FROM feed_trips
),
merged_links AS (
  SELECT a.feed_offset AS from_offset, b.feed_offset AS to_offset
  FROM all_trips a JOIN all_trips b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
)
SELECT (SELECT count(*) FROM all_trips) AS trips, count(*) AS links,
       count(*) FILTER (WHERE from_offset IS NOT NULL AND to_offset IS NOT NULL) AS links_within_increment,
       count(*) FILTER (WHERE (from_offset IS NULL) <> (to_offset IS NULL)) AS links_across
FROM merged_links

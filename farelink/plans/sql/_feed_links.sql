feed_marked AS (
  SELECT *, feed_offset = min(feed_offset) OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RateCodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount) AS is_first
  FROM trip_feed
),
feed_status AS (
  SELECT *,
    CASE WHEN NOT is_first THEN 'resend'
         WHEN coalesce(epoch_us(received_at) - epoch_us(tpep_dropoff_datetime) > 86400000000, false) THEN 'late'
         WHEN (trip_distance > 0 OR isnan(trip_distance))
          AND tpep_pickup_datetime <> tpep_dropoff_datetime
          AND pickup_latitude <> 0 AND NOT isnan(pickup_latitude) AND pickup_latitude BETWEEN -90 AND 90
          AND dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude) AND dropoff_latitude BETWEEN -90 AND 90
          AND pickup_longitude <> 0 AND NOT isnan(pickup_longitude) AND pickup_longitude BETWEEN -180 AND 180
          AND dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude) AND dropoff_longitude BETWEEN -180 AND 180
         THEN 'loaded'
         ELSE 'invalid' END AS status
  FROM feed_marked
),
feed_trips AS (
  SELECT feed_offset, tpep_pickup_datetime AS pickup_time, pickup_latitude AS pickup_lat, pickup_longitude AS pickup_lng,
         tpep_dropoff_datetime AS dropoff_time, dropoff_latitude AS dropoff_lat, dropoff_longitude AS dropoff_lng,
         passenger_count AS passengers, trip_distance AS distance
  FROM feed_status WHERE status = 'loaded'
),
feed_links AS (
  SELECT a.feed_offset AS from_offset, b.feed_offset AS to_offset, b.pickup_time AS to_pickup_time,
         (epoch_us(b.pickup_time) - epoch_us(a.dropoff_time)) // 1000000 AS gap_seconds,
         a.dropoff_lat = b.pickup_lat AND a.dropoff_lng = b.pickup_lng AS same_loc,
         CASE WHEN a.dropoff_lat = b.pickup_lat AND a.dropoff_lng = b.pickup_lng THEN 0.0
              ELSE 6371000 * acos(greatest(-1.0, least(1.0, sin(radians(a.dropoff_lat)) * sin(radians(b.pickup_lat)) + cos(radians(a.dropoff_lat)) * cos(radians(b.pickup_lat)) * cos(radians(abs(a.dropoff_lng - b.pickup_lng)))))) END AS distance_m
  FROM feed_trips a JOIN feed_trips b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
)

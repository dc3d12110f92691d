raw_clean AS (
  SELECT * FROM taxi_trips
  WHERE (trip_distance > 0 OR isnan(trip_distance))
    AND tpep_pickup_datetime <> tpep_dropoff_datetime
    AND pickup_latitude <> 0 AND NOT isnan(pickup_latitude) AND pickup_latitude BETWEEN -90 AND 90
    AND dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude) AND dropoff_latitude BETWEEN -90 AND 90
    AND pickup_longitude <> 0 AND NOT isnan(pickup_longitude) AND pickup_longitude BETWEEN -180 AND 180
    AND dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude) AND dropoff_longitude BETWEEN -180 AND 180
),
trips AS (
  SELECT tpep_pickup_datetime AS pickup_time, pickup_latitude AS pickup_lat, pickup_longitude AS pickup_lng,
         tpep_dropoff_datetime AS dropoff_time, dropoff_latitude AS dropoff_lat, dropoff_longitude AS dropoff_lng,
         passenger_count AS passengers, trip_distance AS distance
  FROM raw_clean
),
links AS (
  SELECT a.pickup_time AS from_pickup_time, a.pickup_lat AS from_pickup_lat, a.pickup_lng AS from_pickup_lng,
         a.dropoff_time AS from_dropoff_time, a.dropoff_lat AS from_dropoff_lat, a.dropoff_lng AS from_dropoff_lng,
         a.passengers AS from_passengers, a.distance AS from_distance,
         b.pickup_time AS to_pickup_time, b.pickup_lat AS to_pickup_lat, b.pickup_lng AS to_pickup_lng,
         b.dropoff_time AS to_dropoff_time, b.dropoff_lat AS to_dropoff_lat, b.dropoff_lng AS to_dropoff_lng,
         b.passengers AS to_passengers, b.distance AS to_distance,
         (epoch_us(b.pickup_time) - epoch_us(a.dropoff_time)) // 1000000 AS gap_s,
         a.dropoff_lat = b.pickup_lat AND a.dropoff_lng = b.pickup_lng AS same_loc
  FROM trips a JOIN trips b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
)

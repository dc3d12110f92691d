SELECT tpep_pickup_datetime AS pickup_time, pickup_latitude AS pickup_lat, pickup_longitude AS pickup_lng,
       tpep_dropoff_datetime AS dropoff_time, dropoff_latitude AS dropoff_lat, dropoff_longitude AS dropoff_lng,
       passenger_count AS passengers, trip_distance AS distance
FROM taxi_trips

WITH {clean_links},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY pickup_time, dropoff_time, dropoff_lat, dropoff_lng, pickup_lat, pickup_lng, passengers NULLS FIRST, distance) AS place
  FROM (SELECT DISTINCT * FROM trips)
)
SELECT a.pickup_time AS first_pickup_time, a.pickup_lat AS first_pickup_lat, a.pickup_lng AS first_pickup_lng,
       a.dropoff_time AS first_dropoff_time, a.dropoff_lat AS first_dropoff_lat, a.dropoff_lng AS first_dropoff_lng,
       a.passengers AS first_passengers, a.distance AS first_distance,
       b.pickup_time AS second_pickup_time, b.pickup_lat AS second_pickup_lat, b.pickup_lng AS second_pickup_lng,
       b.dropoff_time AS second_dropoff_time, b.dropoff_lat AS second_dropoff_lat, b.dropoff_lng AS second_dropoff_lng,
       b.passengers AS second_passengers, b.distance AS second_distance
FROM ranked a JOIN ranked b
  ON a.place < b.place AND b.pickup_time < a.pickup_time + INTERVAL 300 SECOND
 AND b.pickup_lat BETWEEN a.pickup_lat - degrees(200 / 6371000) AND a.pickup_lat + degrees(200 / 6371000)
 AND b.pickup_lng BETWEEN a.pickup_lng - degrees(200 / 6371000) AND a.pickup_lng + degrees(200 / 6371000)
 AND b.dropoff_lat BETWEEN a.dropoff_lat - degrees(200 / 6371000) AND a.dropoff_lat + degrees(200 / 6371000)
 AND b.dropoff_lng BETWEEN a.dropoff_lng - degrees(200 / 6371000) AND a.dropoff_lng + degrees(200 / 6371000)

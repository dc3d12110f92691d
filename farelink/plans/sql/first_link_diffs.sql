WITH {clean_links}
SELECT rank, gap_s AS gap_seconds, CASE WHEN from_dropoff_lat = to_pickup_lat AND from_dropoff_lng = to_pickup_lng THEN 0.0 ELSE 6371000 * acos(greatest(-1.0, least(1.0, sin(radians(from_dropoff_lat)) * sin(radians(to_pickup_lat)) + cos(radians(from_dropoff_lat)) * cos(radians(to_pickup_lat)) * cos(radians(abs(from_dropoff_lng - to_pickup_lng)))))) END AS distance_m
FROM (SELECT row_number() OVER (ORDER BY to_pickup_time, from_dropoff_time, to_pickup_lat, to_pickup_lng, to_dropoff_time, to_dropoff_lat, to_dropoff_lng, to_passengers NULLS FIRST, to_distance, from_pickup_time, from_pickup_lat, from_pickup_lng, from_dropoff_lat, from_dropoff_lng, from_passengers NULLS FIRST, from_distance) AS rank, * FROM links)
WHERE rank <= 100

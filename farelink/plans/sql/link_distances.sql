WITH {clean_links}
SELECT from_pickup_time, from_pickup_lat, from_pickup_lng, from_dropoff_time, from_dropoff_lat, from_dropoff_lng, from_passengers, from_distance, to_pickup_time, to_pickup_lat, to_pickup_lng, to_dropoff_time, to_dropoff_lat, to_dropoff_lng, to_passengers, to_distance, CASE WHEN from_dropoff_lat = to_pickup_lat AND from_dropoff_lng = to_pickup_lng THEN 0.0 ELSE 6371000 * acos(greatest(-1.0, least(1.0, sin(radians(from_dropoff_lat)) * sin(radians(to_pickup_lat)) + cos(radians(from_dropoff_lat)) * cos(radians(to_pickup_lat)) * cos(radians(abs(from_dropoff_lng - to_pickup_lng)))))) END AS distance_m FROM links

WITH {clean_links}
SELECT row_number() OVER (ORDER BY to_pickup_time, from_dropoff_time, to_pickup_lat, to_pickup_lng, to_dropoff_time, to_dropoff_lat, to_dropoff_lng, to_passengers NULLS FIRST, to_distance, from_pickup_time, from_pickup_lat, from_pickup_lng, from_dropoff_lat, from_dropoff_lng, from_passengers NULLS FIRST, from_distance) AS rank, from_pickup_time, from_pickup_lat, from_pickup_lng, from_dropoff_time, from_dropoff_lat, from_dropoff_lng, from_passengers, from_distance, to_pickup_time, to_pickup_lat, to_pickup_lng, to_dropoff_time, to_dropoff_lat, to_dropoff_lng, to_passengers, to_distance
FROM links WHERE same_loc
ORDER BY rank LIMIT 200

WITH {clean_links}
SELECT from_pickup_time, from_pickup_lat, from_pickup_lng, from_dropoff_time, from_dropoff_lat, from_dropoff_lng, from_passengers, from_distance, to_pickup_time, to_pickup_lat, to_pickup_lng, to_dropoff_time, to_dropoff_lat, to_dropoff_lng, to_passengers, to_distance, to_pickup_time - from_dropoff_time AS gap, gap_s AS gap_seconds FROM links

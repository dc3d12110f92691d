WITH {clean_links}
SELECT row_number() OVER (ORDER BY dropoff_time, pickup_time, dropoff_lat, dropoff_lng, pickup_lat, pickup_lng, passengers NULLS FIRST, distance) AS rank, *
FROM trips

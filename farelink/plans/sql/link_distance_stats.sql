WITH {clean_links}, d AS (SELECT CASE WHEN from_dropoff_lat = to_pickup_lat AND from_dropoff_lng = to_pickup_lng THEN 0.0 ELSE 6371000 * acos(greatest(-1.0, least(1.0, sin(radians(from_dropoff_lat)) * sin(radians(to_pickup_lat)) + cos(radians(from_dropoff_lat)) * cos(radians(to_pickup_lat)) * cos(radians(abs(from_dropoff_lng - to_pickup_lng)))))) END AS m FROM links)
SELECT count(*) AS links, count(*) FILTER (WHERE m = 0) AS zero_distance_links, avg(m) AS mean_m, max(m) AS max_m, min(m) AS min_m FROM d

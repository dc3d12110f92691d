WITH {clean_links}, d AS (SELECT gap_s, same_loc, CASE WHEN same_loc THEN 0.0 ELSE 6371000 * acos(greatest(-1.0, least(1.0, sin(radians(from_dropoff_lat)) * sin(radians(to_pickup_lat)) + cos(radians(from_dropoff_lat)) * cos(radians(to_pickup_lat)) * cos(radians(abs(from_dropoff_lng - to_pickup_lng)))))) END AS m FROM links)
SELECT CAST(floor(m / 5) * 5 AS INTEGER) AS band_m, count(*) AS links, count(*) FILTER (WHERE same_loc) AS same_location_links,
       avg(gap_s) AS gap_mean, stddev_pop(gap_s) AS gap_stddev, max(gap_s) AS gap_max, min(gap_s) AS gap_min
FROM d GROUP BY 1

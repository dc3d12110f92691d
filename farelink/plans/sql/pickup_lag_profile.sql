WITH {clean_links},
found AS (
  SELECT (epoch_us(b.pickup_time) - epoch_us(a.dropoff_time) + 900000000) // 60000000 - 15 AS lag_minute,
         a.dropoff_lat = b.pickup_lat AND a.dropoff_lng = b.pickup_lng AS same_loc
  FROM trips a JOIN trips b
    ON b.pickup_time >= a.dropoff_time - INTERVAL 900 SECOND
   AND b.pickup_time < a.dropoff_time + INTERVAL 900 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
)
SELECT k AS lag_minute, count(same_loc) AS pairs, count(*) FILTER (WHERE same_loc) AS same_location_pairs
FROM range(-15, 15) minutes(k) LEFT JOIN found ON lag_minute = k GROUP BY k

WITH {clean_links},
g AS (
  SELECT from_pickup_time, from_pickup_lat, from_pickup_lng, from_dropoff_time, from_dropoff_lat,
         from_dropoff_lng, from_passengers, from_distance,
         count(*) AS candidates, min(to_pickup_time) AS first_pickup_time
  FROM links GROUP BY ALL
)
SELECT g.*, (epoch_us(first_pickup_time) - epoch_us(from_dropoff_time)) // 1000000 AS first_gap_seconds,
       (SELECT bool_or(l.same_loc) FROM links l
         WHERE l.from_pickup_time IS NOT DISTINCT FROM g.from_pickup_time
           AND l.from_pickup_lat IS NOT DISTINCT FROM g.from_pickup_lat
           AND l.from_pickup_lng IS NOT DISTINCT FROM g.from_pickup_lng
           AND l.from_dropoff_time IS NOT DISTINCT FROM g.from_dropoff_time
           AND l.from_dropoff_lat IS NOT DISTINCT FROM g.from_dropoff_lat
           AND l.from_dropoff_lng IS NOT DISTINCT FROM g.from_dropoff_lng
           AND l.from_passengers IS NOT DISTINCT FROM g.from_passengers
           AND l.from_distance IS NOT DISTINCT FROM g.from_distance
           AND l.to_pickup_time = g.first_pickup_time) AS same_location
FROM g

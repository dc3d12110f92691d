WITH {clean_links},
numbered AS (SELECT row_number() OVER () AS id, * FROM trips),
followed AS (
  SELECT DISTINCT a.id
  FROM numbered a JOIN numbered b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
)
SELECT CAST(((epoch_us(n.dropoff_time) // 3600000000) % 24 + 24) % 24 AS INTEGER) AS hour,
       count(*) AS trips, count(f.id) AS followed, count(f.id) / count(*) AS rate
FROM numbered n LEFT JOIN followed f ON f.id = n.id
GROUP BY 1

WITH {clean_links},
numbered AS (SELECT row_number() OVER () AS id, * FROM trips),
pairs AS (
  SELECT a.id AS a_id, b.id AS b_id
  FROM numbered a JOIN numbered b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
),
deg AS (
  SELECT n.id,
         (SELECT count(*) FROM pairs p WHERE p.a_id = n.id) AS out_degree,
         (SELECT count(*) FROM pairs p WHERE p.b_id = n.id) AS in_degree
  FROM numbered n
)
SELECT 'out' AS side, out_degree AS degree, count(*) AS trips FROM deg GROUP BY out_degree
UNION ALL
SELECT 'in' AS side, in_degree AS degree, count(*) AS trips FROM deg GROUP BY in_degree

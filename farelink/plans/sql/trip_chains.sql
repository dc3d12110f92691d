WITH RECURSIVE {clean_links},
nodes AS (
  SELECT row_number() OVER () AS node, * FROM (SELECT DISTINCT * FROM trips)
),
edges AS (
  SELECT a.node AS u, b.node AS v
  FROM nodes a JOIN nodes b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
),
sym AS (SELECT u, v FROM edges UNION SELECT v, u FROM edges),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT s.v, r.other FROM reach r JOIN sym s ON s.u = r.node
),
component AS (SELECT node, min(other) AS comp FROM reach GROUP BY node),
members AS (SELECT n.*, c.comp FROM nodes n JOIN component c USING (node)),
chains AS (
  SELECT comp, count(*) AS chain_size, min(pickup_time) AS chain_start, max(dropoff_time) AS chain_end
  FROM members GROUP BY comp
)
SELECT pickup_time, pickup_lat, pickup_lng, dropoff_time, dropoff_lat, dropoff_lng, passengers, distance,
       chain_size, chain_start, chain_end
FROM members JOIN chains USING (comp)

WITH RECURSIVE {clean_links},
nodes AS (
  SELECT row_number() OVER () AS node, * FROM (SELECT DISTINCT * FROM trips WHERE dropoff_time > pickup_time)
),
edges AS (
  SELECT a.node AS u, b.node AS v
  FROM nodes a JOIN nodes b
    ON b.pickup_time >= a.dropoff_time
   AND b.pickup_time < a.dropoff_time + INTERVAL 60 SECOND
   AND b.pickup_lat BETWEEN a.dropoff_lat - 1.7986432118374611e-4 AND a.dropoff_lat + 1.7986432118374611e-4
   AND b.pickup_lng BETWEEN a.dropoff_lng - 1.7986432118374611e-4 AND a.dropoff_lng + 1.7986432118374611e-4
  WHERE a.node <> b.node
),
paths(node, depth) AS (
  SELECT node, 1 FROM nodes
  UNION
  SELECT e.v, p.depth + 1 FROM paths p JOIN edges e ON e.u = p.node
),
deepest AS (SELECT node, max(depth) AS depth FROM paths GROUP BY node)
SELECT depth, count(*) AS trips FROM deepest GROUP BY depth

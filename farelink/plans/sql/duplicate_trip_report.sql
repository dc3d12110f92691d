WITH {clean_links},
g AS (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL HAVING count(*) > 1)
SELECT g.*,
       coalesce((g.trip_distance > 0 OR isnan(g.trip_distance))
         AND g.tpep_pickup_datetime <> g.tpep_dropoff_datetime
         AND g.pickup_latitude <> 0 AND NOT isnan(g.pickup_latitude) AND g.pickup_latitude BETWEEN -90 AND 90
         AND g.dropoff_latitude <> 0 AND NOT isnan(g.dropoff_latitude) AND g.dropoff_latitude BETWEEN -90 AND 90
         AND g.pickup_longitude <> 0 AND NOT isnan(g.pickup_longitude) AND g.pickup_longitude BETWEEN -180 AND 180
         AND g.dropoff_longitude <> 0 AND NOT isnan(g.dropoff_longitude) AND g.dropoff_longitude BETWEEN -180 AND 180,
         false) AS clean
FROM g

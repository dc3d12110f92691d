WITH {clean_links},
dt AS (SELECT DATE '1970-01-01' + CAST(epoch_us(pickup_time) // 86400000000 AS INTEGER) AS day, count(*) AS trips FROM trips GROUP BY 1),
dl AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(to_pickup_time) // 86400000000 AS INTEGER) AS day, count(*) AS links,
         count(*) FILTER (WHERE same_loc) AS same_location_links,
         avg(gap_s) FILTER (WHERE same_loc) AS gap_mean, stddev_pop(gap_s) FILTER (WHERE same_loc) AS gap_stddev
  FROM links GROUP BY 1
)
SELECT coalesce(dt.day, dl.day) AS day, coalesce(trips, 0) AS trips, coalesce(links, 0) AS links,
       coalesce(same_location_links, 0) AS same_location_links, gap_mean, gap_stddev
FROM dt FULL JOIN dl ON dt.day = dl.day

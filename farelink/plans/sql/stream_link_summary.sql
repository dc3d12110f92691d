WITH {feed_links}
SELECT (SELECT count(*) FROM feed_trips) AS trips, count(*) AS links, count(*) FILTER (WHERE same_loc) AS same_location_links,
       count(gap_seconds) FILTER (WHERE same_loc) AS gap_count, avg(gap_seconds) FILTER (WHERE same_loc) AS gap_mean,
       stddev_pop(gap_seconds) FILTER (WHERE same_loc) AS gap_stddev, max(gap_seconds) FILTER (WHERE same_loc) AS gap_max,
       min(gap_seconds) FILTER (WHERE same_loc) AS gap_min
FROM feed_links

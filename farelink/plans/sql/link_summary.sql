WITH {clean_links}
SELECT (SELECT count(*) FROM trips) AS trips, count(*) AS links, count(*) FILTER (WHERE same_loc) AS same_location_links,
       count(gap_s) FILTER (WHERE same_loc) AS gap_count, avg(gap_s) FILTER (WHERE same_loc) AS gap_mean,
       stddev_pop(gap_s) FILTER (WHERE same_loc) AS gap_stddev, max(gap_s) FILTER (WHERE same_loc) AS gap_max,
       min(gap_s) FILTER (WHERE same_loc) AS gap_min
FROM links

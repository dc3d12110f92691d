WITH {clean_links}
SELECT count(gap_s) AS gap_count, avg(gap_s) AS gap_mean, stddev_pop(gap_s) AS gap_stddev,
       max(gap_s) AS gap_max, min(gap_s) AS gap_min
FROM links WHERE same_loc

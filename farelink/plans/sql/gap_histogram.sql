WITH {clean_links}
SELECT gap_s AS gap_seconds, count(*) AS links, count(*) FILTER (WHERE same_loc) AS same_location_links
FROM links GROUP BY gap_s

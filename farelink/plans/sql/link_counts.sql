WITH {clean_links}
SELECT count(*) AS links, count(*) FILTER (WHERE same_loc) AS same_location_links FROM links

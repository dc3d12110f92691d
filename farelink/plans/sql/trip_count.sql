WITH {clean_links}
SELECT count(*) AS trips FROM trips

WITH {clean_links}
SELECT * FROM trips

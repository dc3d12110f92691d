WITH {clean_links}
SELECT * FROM trips
WHERE pickup_time BETWEEN TIMESTAMPTZ '2015-01-01 06:00:00+00' AND TIMESTAMPTZ '2015-01-01 07:00:00+00'

WITH {clean_links},
under_way AS (
  SELECT epoch_us(pickup_time) AS p, epoch_us(dropoff_time) AS d
  FROM (SELECT DISTINCT * FROM trips) WHERE dropoff_time > pickup_time
),
parts AS (
  SELECT h * 3600000000 AS h, greatest(p, h * 3600000000) AS p, least(d, (h + 1) * 3600000000) AS d
  FROM (SELECT p, d, unnest(generate_series(CAST(floor(p / 3600000000) AS BIGINT), CAST(floor((d - 1) / 3600000000) AS BIGINT))) AS h FROM under_way)
),
peaks AS (
  SELECT h, max(n) AS n
  FROM (SELECT a.h, a.p, count(*) AS n FROM (SELECT DISTINCT h, p FROM parts) a JOIN parts b ON b.h = a.h AND b.p <= a.p AND b.d > a.p GROUP BY ALL)
  GROUP BY h
)
SELECT make_timestamp(h) AS hour, any_value(n) AS peak_trips, CAST(sum(d - p) AS DOUBLE) / 1000000 AS busy_seconds
FROM parts JOIN peaks USING (h) GROUP BY h

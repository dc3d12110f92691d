WITH {clean_links},
settings AS (
  SELECT tolerance_id, window_seconds, distance_m,
         coalesce(window_seconds >= 0 AND distance_m > 0 AND NOT isnan(distance_m), false) AS valid,
         degrees(distance_m / 6371000) AS delta
  FROM link_tolerances
),
tl AS (
  SELECT s.tolerance_id,
         (epoch_us(b.pickup_time) - epoch_us(a.dropoff_time)) // 1000000 AS gap_s,
         a.dropoff_lat = b.pickup_lat AND a.dropoff_lng = b.pickup_lng AS same_loc
  FROM settings s JOIN trips a ON s.valid JOIN trips b
    ON epoch_us(b.pickup_time) >= epoch_us(a.dropoff_time)
   AND epoch_us(b.pickup_time) < epoch_us(a.dropoff_time) + s.window_seconds * 1000000
   AND b.pickup_lat BETWEEN a.dropoff_lat - s.delta AND a.dropoff_lat + s.delta
   AND b.pickup_lng BETWEEN a.dropoff_lng - s.delta AND a.dropoff_lng + s.delta
),
agg AS (
  SELECT tolerance_id, count(*) AS links, count(*) FILTER (WHERE same_loc) AS same_location_links,
         count(gap_s) FILTER (WHERE same_loc) AS gap_count, avg(gap_s) FILTER (WHERE same_loc) AS gap_mean,
         stddev_pop(gap_s) FILTER (WHERE same_loc) AS gap_stddev, max(gap_s) FILTER (WHERE same_loc) AS gap_max,
         min(gap_s) FILTER (WHERE same_loc) AS gap_min
  FROM tl GROUP BY tolerance_id
)
SELECT s.tolerance_id, s.valid,
       CASE WHEN s.valid THEN coalesce(a.links, 0) END AS links,
       CASE WHEN s.valid THEN coalesce(a.same_location_links, 0) END AS same_location_links,
       CASE WHEN s.valid THEN coalesce(a.gap_count, 0) END AS gap_count,
       a.gap_mean, a.gap_stddev, a.gap_max, a.gap_min
FROM settings s LEFT JOIN agg a USING (tolerance_id)

WITH {feed_links}
SELECT make_timestamp(epoch_us(to_pickup_time) // 3600000000 * 3600000000) AS hour_start, count(*) AS links,
       count(*) FILTER (WHERE same_loc) AS same_location_links, sum(gap_seconds) AS gap_sum_seconds
FROM feed_links GROUP BY 1

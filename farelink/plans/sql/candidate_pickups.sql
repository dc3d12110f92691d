WITH {clean_links}
SELECT r.range_id, t.*
FROM trips t JOIN time_ranges r ON t.pickup_time >= r.range_begin AND t.pickup_time <= r.range_end

WITH {clean_links}
SELECT r.range_id,
       (SELECT count(*) FROM trips t WHERE t.pickup_time >= r.range_begin AND t.pickup_time <= r.range_end) AS pickups,
       (SELECT count(*) FROM links l WHERE l.to_pickup_time >= r.range_begin AND l.to_pickup_time <= r.range_end) AS links,
       (SELECT count(*) FROM links l WHERE l.to_pickup_time >= r.range_begin AND l.to_pickup_time <= r.range_end
          AND l.same_loc) AS same_location_links,
       (SELECT avg(gap_s) FROM links l WHERE l.to_pickup_time >= r.range_begin AND l.to_pickup_time <= r.range_end) AS gap_mean
FROM time_ranges r

WITH {feed_links}
SELECT from_offset, to_offset, gap_seconds, distance_m FROM feed_links

WITH {feed_links}
SELECT * FROM feed_trips

WITH {feed_links}
SELECT b.box_id, make_timestamp(epoch_us(t.pickup_time) // 900000000 * 900000000) AS window_start, count(*) AS pickups
FROM feed_trips t JOIN search_boxes b
  ON t.pickup_lat BETWEEN b.lower_lat AND b.upper_lat AND t.pickup_lng BETWEEN b.lower_lng AND b.upper_lng
GROUP BY 1, 2

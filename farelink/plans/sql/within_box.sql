WITH {clean_links}
SELECT b.box_id, t.*
FROM trips t JOIN search_boxes b
  ON t.pickup_lat >= b.lower_lat AND t.pickup_lat <= b.upper_lat AND t.pickup_lng >= b.lower_lng AND t.pickup_lng <= b.upper_lng

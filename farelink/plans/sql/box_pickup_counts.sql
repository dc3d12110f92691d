WITH {clean_links}
SELECT b.box_id, b.box_name,
       (SELECT count(*) FROM trips t WHERE t.pickup_lat >= b.lower_lat AND t.pickup_lat <= b.upper_lat
          AND t.pickup_lng >= b.lower_lng AND t.pickup_lng <= b.upper_lng) AS pickups,
       (SELECT count(*) FROM links l WHERE l.to_pickup_lat >= b.lower_lat AND l.to_pickup_lat <= b.upper_lat
          AND l.to_pickup_lng >= b.lower_lng AND l.to_pickup_lng <= b.upper_lng) AS linked_pickups
FROM search_boxes b

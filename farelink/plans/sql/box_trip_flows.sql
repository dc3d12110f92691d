WITH {clean_links}
SELECT f.box_id AS from_box_id, t.box_id AS to_box_id, count(*) AS trips,
       median(epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1000000 AS median_seconds
FROM trips
JOIN search_boxes f ON pickup_lat BETWEEN f.lower_lat AND f.upper_lat AND pickup_lng BETWEEN f.lower_lng AND f.upper_lng
JOIN search_boxes t ON dropoff_lat BETWEEN t.lower_lat AND t.upper_lat AND dropoff_lng BETWEEN t.lower_lng AND t.upper_lng
GROUP BY ALL

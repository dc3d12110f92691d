WITH {clean_links}
SELECT *, dropoff_time AS window_begin, dropoff_time + INTERVAL 60 SECOND AS window_end,
       dropoff_lat - 1.7986432118374611e-4 AS box_lower_lat, dropoff_lat + 1.7986432118374611e-4 AS box_upper_lat,
       dropoff_lng - 1.7986432118374611e-4 AS box_lower_lng, dropoff_lng + 1.7986432118374611e-4 AS box_upper_lng
FROM trips

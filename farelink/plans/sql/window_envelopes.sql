WITH {clean_links}
SELECT to_timestamp((epoch_us(dropoff_time) // 3600000000) * 3600) AS dropoff_hour,
       min(dropoff_time) AS window_begin, max(dropoff_time) + INTERVAL 60 SECOND AS window_end, count(*) AS trips
FROM trips GROUP BY 1

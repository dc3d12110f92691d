WITH {feed_links}
SELECT make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) AS hour, count(*) AS records,
       count(*) FILTER (WHERE status = 'resend') AS resends, count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff,
       max((epoch_us(received_at) - epoch_us(tpep_dropoff_datetime)) / 1e6) FILTER (WHERE status <> 'resend') AS max_lag_seconds
FROM feed_status GROUP BY 1

WITH {clean_links}
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(pickup_time) / 86400000000) AS INTEGER) AS pickup_date, * FROM trips

csv_split AS (
  SELECT file_id, line_no, line, txt,
         list_transform(string_split(txt, ','), lambda f: regexp_replace(regexp_replace(f, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1')) AS fields
  FROM (SELECT file_id, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g') AS txt
        FROM trip_csv_lines)
),
csv_heads AS (
  SELECT *, len(header) = 18 AND p_VendorID > 0 AND p_tpep_pickup_datetime > 0 AND p_tpep_dropoff_datetime > 0 AND p_passenger_count > 0 AND p_trip_distance > 0 AND p_pickup_longitude > 0 AND p_pickup_latitude > 0 AND p_RateCodeID > 0 AND p_store_and_fwd_flag > 0 AND p_dropoff_longitude > 0 AND p_dropoff_latitude > 0 AND p_payment_type > 0 AND p_fare_amount > 0 AND p_extra > 0 AND p_mta_tax > 0 AND p_tip_amount > 0 AND p_tolls_amount > 0 AND p_total_amount > 0 AS header_ok,
         len(header) = 18 AND p_VendorID > 0 AND p_tpep_pickup_datetime > 0 AND p_tpep_dropoff_datetime > 0 AND p_passenger_count > 0 AND p_trip_distance > 0 AND p_pickup_longitude > 0 AND p_pickup_latitude > 0 AND p_RateCodeID > 0 AND p_store_and_fwd_flag > 0 AND p_dropoff_longitude > 0 AND p_dropoff_latitude > 0 AND p_payment_type > 0 AND p_fare_amount > 0 AND p_extra > 0 AND p_mta_tax > 0 AND p_tip_amount > 0 AND p_tolls_amount > 0 AND p_total_amount > 0 AND header <> ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'pickup_longitude', 'pickup_latitude', 'ratecodeid', 'store_and_fwd_flag', 'dropoff_longitude', 'dropoff_latitude', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'total_amount'] AS reordered
  FROM (SELECT file_id, header,
         coalesce(list_position(header, 'vendorid'), 0) AS p_VendorID,
         coalesce(list_position(header, 'tpep_pickup_datetime'), 0) AS p_tpep_pickup_datetime,
         coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) AS p_tpep_dropoff_datetime,
         coalesce(list_position(header, 'passenger_count'), 0) AS p_passenger_count,
         coalesce(list_position(header, 'trip_distance'), 0) AS p_trip_distance,
         coalesce(list_position(header, 'pickup_longitude'), 0) AS p_pickup_longitude,
         coalesce(list_position(header, 'pickup_latitude'), 0) AS p_pickup_latitude,
         coalesce(list_position(header, 'ratecodeid'), 0) AS p_RateCodeID,
         coalesce(list_position(header, 'store_and_fwd_flag'), 0) AS p_store_and_fwd_flag,
         coalesce(list_position(header, 'dropoff_longitude'), 0) AS p_dropoff_longitude,
         coalesce(list_position(header, 'dropoff_latitude'), 0) AS p_dropoff_latitude,
         coalesce(list_position(header, 'payment_type'), 0) AS p_payment_type,
         coalesce(list_position(header, 'fare_amount'), 0) AS p_fare_amount,
         coalesce(list_position(header, 'extra'), 0) AS p_extra,
         coalesce(list_position(header, 'mta_tax'), 0) AS p_mta_tax,
         coalesce(list_position(header, 'tip_amount'), 0) AS p_tip_amount,
         coalesce(list_position(header, 'tolls_amount'), 0) AS p_tolls_amount,
         coalesce(list_position(header, 'total_amount'), 0) AS p_total_amount
        FROM (SELECT DISTINCT ON (file_id) file_id, list_transform(fields, lambda f: lower(f)) AS header
              FROM csv_split WHERE line_no = 1))
),
csv_raw AS (
  SELECT b.file_id, b.line_no, b.line, b.txt, b.fields, coalesce(h.header_ok, false) AS header_ok,
         list_sort(list_transform(b.fields, lambda f: lower(f))) = ['dropoff_latitude', 'dropoff_longitude', 'extra', 'fare_amount', 'mta_tax', 'passenger_count', 'payment_type', 'pickup_latitude', 'pickup_longitude', 'ratecodeid', 'store_and_fwd_flag', 'tip_amount', 'tolls_amount', 'total_amount', 'tpep_dropoff_datetime', 'tpep_pickup_datetime', 'trip_distance', 'vendorid']
           OR coalesce(list_transform(b.fields, lambda f: lower(f)) = h.header, false) AS header_repeat,
         nullif(CASE WHEN h.p_VendorID > 0 THEN fields[h.p_VendorID] END, '') AS r_VendorID,
         nullif(CASE WHEN h.p_tpep_pickup_datetime > 0 THEN fields[h.p_tpep_pickup_datetime] END, '') AS r_tpep_pickup_datetime,
         nullif(CASE WHEN h.p_tpep_dropoff_datetime > 0 THEN fields[h.p_tpep_dropoff_datetime] END, '') AS r_tpep_dropoff_datetime,
         nullif(CASE WHEN h.p_passenger_count > 0 THEN fields[h.p_passenger_count] END, '') AS r_passenger_count,
         nullif(CASE WHEN h.p_trip_distance > 0 THEN fields[h.p_trip_distance] END, '') AS r_trip_distance,
         nullif(CASE WHEN h.p_pickup_longitude > 0 THEN fields[h.p_pickup_longitude] END, '') AS r_pickup_longitude,
         nullif(CASE WHEN h.p_pickup_latitude > 0 THEN fields[h.p_pickup_latitude] END, '') AS r_pickup_latitude,
         nullif(CASE WHEN h.p_RateCodeID > 0 THEN fields[h.p_RateCodeID] END, '') AS r_RateCodeID,
         nullif(CASE WHEN h.p_store_and_fwd_flag > 0 THEN fields[h.p_store_and_fwd_flag] END, '') AS r_store_and_fwd_flag,
         nullif(CASE WHEN h.p_dropoff_longitude > 0 THEN fields[h.p_dropoff_longitude] END, '') AS r_dropoff_longitude,
         nullif(CASE WHEN h.p_dropoff_latitude > 0 THEN fields[h.p_dropoff_latitude] END, '') AS r_dropoff_latitude,
         nullif(CASE WHEN h.p_payment_type > 0 THEN fields[h.p_payment_type] END, '') AS r_payment_type,
         nullif(CASE WHEN h.p_fare_amount > 0 THEN fields[h.p_fare_amount] END, '') AS r_fare_amount,
         nullif(CASE WHEN h.p_extra > 0 THEN fields[h.p_extra] END, '') AS r_extra,
         nullif(CASE WHEN h.p_mta_tax > 0 THEN fields[h.p_mta_tax] END, '') AS r_mta_tax,
         nullif(CASE WHEN h.p_tip_amount > 0 THEN fields[h.p_tip_amount] END, '') AS r_tip_amount,
         nullif(CASE WHEN h.p_tolls_amount > 0 THEN fields[h.p_tolls_amount] END, '') AS r_tolls_amount,
         nullif(CASE WHEN h.p_total_amount > 0 THEN fields[h.p_total_amount] END, '') AS r_total_amount
  FROM csv_split b LEFT JOIN csv_heads h USING (file_id)
  WHERE b.line_no <> 1
),
csv_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(r_VendorID, '[+-]?[0-9]+') THEN TRY_CAST(r_VendorID AS INTEGER) END AS VendorID,
         CASE WHEN regexp_full_match(r_tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(r_tpep_pickup_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS tpep_pickup_datetime,
         CASE WHEN regexp_full_match(r_tpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(r_tpep_dropoff_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS tpep_dropoff_datetime,
         CASE WHEN regexp_full_match(r_passenger_count, '[+-]?[0-9]+') THEN TRY_CAST(r_passenger_count AS INTEGER) END AS passenger_count,
         CASE WHEN regexp_full_match(r_trip_distance, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_trip_distance), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_trip_distance AS DOUBLE) END AS trip_distance,
         CASE WHEN regexp_full_match(r_pickup_longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_pickup_longitude), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_pickup_longitude AS DOUBLE) END AS pickup_longitude,
         CASE WHEN regexp_full_match(r_pickup_latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_pickup_latitude), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_pickup_latitude AS DOUBLE) END AS pickup_latitude,
         CASE WHEN regexp_full_match(r_RateCodeID, '[+-]?[0-9]+') THEN TRY_CAST(r_RateCodeID AS INTEGER) END AS RateCodeID,
         r_store_and_fwd_flag AS store_and_fwd_flag,
         CASE WHEN regexp_full_match(r_dropoff_longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_dropoff_longitude), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_dropoff_longitude AS DOUBLE) END AS dropoff_longitude,
         CASE WHEN regexp_full_match(r_dropoff_latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_dropoff_latitude), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_dropoff_latitude AS DOUBLE) END AS dropoff_latitude,
         CASE WHEN regexp_full_match(r_payment_type, '[+-]?[0-9]+') THEN TRY_CAST(r_payment_type AS INTEGER) END AS payment_type,
         CASE WHEN regexp_full_match(r_fare_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_fare_amount), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_fare_amount AS DOUBLE) END AS fare_amount,
         CASE WHEN regexp_full_match(r_extra, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_extra), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_extra AS DOUBLE) END AS extra,
         CASE WHEN regexp_full_match(r_mta_tax, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_mta_tax), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_mta_tax AS DOUBLE) END AS mta_tax,
         CASE WHEN regexp_full_match(r_tip_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_tip_amount), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_tip_amount AS DOUBLE) END AS tip_amount,
         CASE WHEN regexp_full_match(r_tolls_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_tolls_amount), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_tolls_amount AS DOUBLE) END AS tolls_amount,
         CASE WHEN regexp_full_match(r_total_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(r_total_amount), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(r_total_amount AS DOUBLE) END AS total_amount
  FROM csv_raw
),
csv_classified AS (
  SELECT file_id, line_no, line,
         CASE WHEN txt = '' THEN 'empty'
              WHEN header_repeat THEN 'header'
              WHEN len(fields) = 18 AND header_ok AND NOT ((r_VendorID IS NOT NULL AND VendorID IS NULL) OR (r_tpep_pickup_datetime IS NOT NULL AND tpep_pickup_datetime IS NULL) OR (r_tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime IS NULL) OR (r_passenger_count IS NOT NULL AND passenger_count IS NULL) OR (r_trip_distance IS NOT NULL AND trip_distance IS NULL) OR (r_pickup_longitude IS NOT NULL AND pickup_longitude IS NULL) OR (r_pickup_latitude IS NOT NULL AND pickup_latitude IS NULL) OR (r_RateCodeID IS NOT NULL AND RateCodeID IS NULL) OR (r_store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag IS NULL) OR (r_dropoff_longitude IS NOT NULL AND dropoff_longitude IS NULL) OR (r_dropoff_latitude IS NOT NULL AND dropoff_latitude IS NULL) OR (r_payment_type IS NOT NULL AND payment_type IS NULL) OR (r_fare_amount IS NOT NULL AND fare_amount IS NULL) OR (r_extra IS NOT NULL AND extra IS NULL) OR (r_mta_tax IS NOT NULL AND mta_tax IS NULL) OR (r_tip_amount IS NOT NULL AND tip_amount IS NULL) OR (r_tolls_amount IS NOT NULL AND tolls_amount IS NULL) OR (r_total_amount IS NOT NULL AND total_amount IS NULL)) THEN 'loaded'
              ELSE 'quarantined' END AS kind,
         CASE WHEN len(fields) <> 18 THEN 'field_count' ELSE 'bad_value' END AS fail_reason,
         VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RateCodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount
  FROM csv_parsed
)

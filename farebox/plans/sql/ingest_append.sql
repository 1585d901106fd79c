-- trip_records plus the 2021-01 files' loadable lines appended twice.
WITH hdr AS (
  SELECT file_name, string_split(line, ',') AS raw_names,
         list_transform(string_split(line, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
  FROM landing_lines WHERE line_number = 1
), data AS (
  SELECT l.line_id, l.file_name, l.line_number, l.line, h.names, len(h.raw_names) AS width,
         regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw_fields
  FROM landing_lines l JOIN hdr h USING (file_name)
  WHERE l.line_number > 1 AND list_contains(h.names, 'tpep_pickup_datetime')
    AND l.file_name LIKE '%output_2021-01.csv.gz'
), clean AS (
  SELECT *, list_transform(raw_fields, lambda x:
           CASE WHEN (CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END)
                     IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL
                ELSE (CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) END) AS fields
  FROM data
), picked AS (
  SELECT line_id, file_name, line_number, line, names, len(fields) = width AS width_ok,
         fields[list_position(names, 'vendorid')] AS t_vendorid, list_position(names, 'vendorid') AS p_vendorid,
         fields[list_position(names, 'tpep_pickup_datetime')] AS t_tpep_pickup_datetime, list_position(names, 'tpep_pickup_datetime') AS p_tpep_pickup_datetime,
         fields[list_position(names, 'tpep_dropoff_datetime')] AS t_tpep_dropoff_datetime, list_position(names, 'tpep_dropoff_datetime') AS p_tpep_dropoff_datetime,
         fields[list_position(names, 'passenger_count')] AS t_passenger_count, list_position(names, 'passenger_count') AS p_passenger_count,
         fields[list_position(names, 'trip_distance')] AS t_trip_distance, list_position(names, 'trip_distance') AS p_trip_distance,
         fields[list_position(names, 'ratecodeid')] AS t_ratecodeid, list_position(names, 'ratecodeid') AS p_ratecodeid,
         fields[list_position(names, 'store_and_fwd_flag')] AS t_store_and_fwd_flag, list_position(names, 'store_and_fwd_flag') AS p_store_and_fwd_flag,
         fields[list_position(names, 'pulocationid')] AS t_pulocationid, list_position(names, 'pulocationid') AS p_pulocationid,
         fields[list_position(names, 'dolocationid')] AS t_dolocationid, list_position(names, 'dolocationid') AS p_dolocationid,
         fields[list_position(names, 'payment_type')] AS t_payment_type, list_position(names, 'payment_type') AS p_payment_type,
         fields[list_position(names, 'fare_amount')] AS t_fare_amount, list_position(names, 'fare_amount') AS p_fare_amount,
         fields[list_position(names, 'extra')] AS t_extra, list_position(names, 'extra') AS p_extra,
         fields[list_position(names, 'mta_tax')] AS t_mta_tax, list_position(names, 'mta_tax') AS p_mta_tax,
         fields[list_position(names, 'tip_amount')] AS t_tip_amount, list_position(names, 'tip_amount') AS p_tip_amount,
         fields[list_position(names, 'tolls_amount')] AS t_tolls_amount, list_position(names, 'tolls_amount') AS p_tolls_amount,
         fields[list_position(names, 'improvement_surcharge')] AS t_improvement_surcharge, list_position(names, 'improvement_surcharge') AS p_improvement_surcharge,
         fields[list_position(names, 'total_amount')] AS t_total_amount, list_position(names, 'total_amount') AS p_total_amount,
         fields[list_position(names, 'congestion_surcharge')] AS t_congestion_surcharge, list_position(names, 'congestion_surcharge') AS p_congestion_surcharge,
         fields[list_position(names, 'airport_fee')] AS t_airport_fee, list_position(names, 'airport_fee') AS p_airport_fee
  FROM clean
), typed AS (
  SELECT *,
         CASE WHEN TRY_CAST(t_vendorid AS DOUBLE) = floor(TRY_CAST(t_vendorid AS DOUBLE)) AND abs(TRY_CAST(t_vendorid AS DOUBLE)) <= 2147483647 THEN CAST(TRY_CAST(t_vendorid AS DOUBLE) AS INTEGER) END AS v_vendorid,
         CASE WHEN regexp_matches(t_tpep_pickup_datetime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(t_tpep_pickup_datetime AS TIMESTAMP) END AS v_tpep_pickup_datetime,
         CASE WHEN regexp_matches(t_tpep_dropoff_datetime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(t_tpep_dropoff_datetime AS TIMESTAMP) END AS v_tpep_dropoff_datetime,
         CASE WHEN TRY_CAST(t_passenger_count AS DOUBLE) = floor(TRY_CAST(t_passenger_count AS DOUBLE)) AND abs(TRY_CAST(t_passenger_count AS DOUBLE)) <= 2147483647 THEN CAST(TRY_CAST(t_passenger_count AS DOUBLE) AS INTEGER) END AS v_passenger_count,
         TRY_CAST(t_trip_distance AS DOUBLE) AS v_trip_distance,
         CASE WHEN TRY_CAST(t_ratecodeid AS DOUBLE) = floor(TRY_CAST(t_ratecodeid AS DOUBLE)) AND abs(TRY_CAST(t_ratecodeid AS DOUBLE)) <= 2147483647 THEN CAST(TRY_CAST(t_ratecodeid AS DOUBLE) AS INTEGER) END AS v_ratecodeid,
         t_store_and_fwd_flag AS v_store_and_fwd_flag,
         CASE WHEN TRY_CAST(t_pulocationid AS DOUBLE) = floor(TRY_CAST(t_pulocationid AS DOUBLE)) AND abs(TRY_CAST(t_pulocationid AS DOUBLE)) <= 2147483647 THEN CAST(TRY_CAST(t_pulocationid AS DOUBLE) AS INTEGER) END AS v_pulocationid,
         CASE WHEN TRY_CAST(t_dolocationid AS DOUBLE) = floor(TRY_CAST(t_dolocationid AS DOUBLE)) AND abs(TRY_CAST(t_dolocationid AS DOUBLE)) <= 2147483647 THEN CAST(TRY_CAST(t_dolocationid AS DOUBLE) AS INTEGER) END AS v_dolocationid,
         CASE WHEN TRY_CAST(t_payment_type AS DOUBLE) = floor(TRY_CAST(t_payment_type AS DOUBLE)) AND abs(TRY_CAST(t_payment_type AS DOUBLE)) <= 2147483647 THEN CAST(TRY_CAST(t_payment_type AS DOUBLE) AS INTEGER) END AS v_payment_type,
         TRY_CAST(t_fare_amount AS DOUBLE) AS v_fare_amount,
         TRY_CAST(t_extra AS DOUBLE) AS v_extra,
         TRY_CAST(t_mta_tax AS DOUBLE) AS v_mta_tax,
         TRY_CAST(t_tip_amount AS DOUBLE) AS v_tip_amount,
         TRY_CAST(t_tolls_amount AS DOUBLE) AS v_tolls_amount,
         TRY_CAST(t_improvement_surcharge AS DOUBLE) AS v_improvement_surcharge,
         TRY_CAST(t_total_amount AS DOUBLE) AS v_total_amount,
         TRY_CAST(t_congestion_surcharge AS DOUBLE) AS v_congestion_surcharge,
         TRY_CAST(t_airport_fee AS DOUBLE) AS v_airport_fee
  FROM picked
), parsed AS (
  SELECT line_id, file_name, line_number, line,
         CASE WHEN NOT width_ok THEN 'field_count'
              WHEN least(CASE WHEN t_vendorid IS NOT NULL AND v_vendorid IS NULL THEN p_vendorid END, CASE WHEN t_tpep_pickup_datetime IS NOT NULL AND v_tpep_pickup_datetime IS NULL THEN p_tpep_pickup_datetime END, CASE WHEN t_tpep_dropoff_datetime IS NOT NULL AND v_tpep_dropoff_datetime IS NULL THEN p_tpep_dropoff_datetime END, CASE WHEN t_passenger_count IS NOT NULL AND v_passenger_count IS NULL THEN p_passenger_count END, CASE WHEN t_trip_distance IS NOT NULL AND v_trip_distance IS NULL THEN p_trip_distance END, CASE WHEN t_ratecodeid IS NOT NULL AND v_ratecodeid IS NULL THEN p_ratecodeid END, CASE WHEN t_store_and_fwd_flag IS NOT NULL AND v_store_and_fwd_flag IS NULL THEN p_store_and_fwd_flag END, CASE WHEN t_pulocationid IS NOT NULL AND v_pulocationid IS NULL THEN p_pulocationid END, CASE WHEN t_dolocationid IS NOT NULL AND v_dolocationid IS NULL THEN p_dolocationid END, CASE WHEN t_payment_type IS NOT NULL AND v_payment_type IS NULL THEN p_payment_type END, CASE WHEN t_fare_amount IS NOT NULL AND v_fare_amount IS NULL THEN p_fare_amount END, CASE WHEN t_extra IS NOT NULL AND v_extra IS NULL THEN p_extra END, CASE WHEN t_mta_tax IS NOT NULL AND v_mta_tax IS NULL THEN p_mta_tax END, CASE WHEN t_tip_amount IS NOT NULL AND v_tip_amount IS NULL THEN p_tip_amount END, CASE WHEN t_tolls_amount IS NOT NULL AND v_tolls_amount IS NULL THEN p_tolls_amount END, CASE WHEN t_improvement_surcharge IS NOT NULL AND v_improvement_surcharge IS NULL THEN p_improvement_surcharge END, CASE WHEN t_total_amount IS NOT NULL AND v_total_amount IS NULL THEN p_total_amount END, CASE WHEN t_congestion_surcharge IS NOT NULL AND v_congestion_surcharge IS NULL THEN p_congestion_surcharge END, CASE WHEN t_airport_fee IS NOT NULL AND v_airport_fee IS NULL THEN p_airport_fee END) IS NOT NULL THEN 'bad_value' ELSE 'ok' END AS status,
         CASE WHEN width_ok THEN names[least(CASE WHEN t_vendorid IS NOT NULL AND v_vendorid IS NULL THEN p_vendorid END, CASE WHEN t_tpep_pickup_datetime IS NOT NULL AND v_tpep_pickup_datetime IS NULL THEN p_tpep_pickup_datetime END, CASE WHEN t_tpep_dropoff_datetime IS NOT NULL AND v_tpep_dropoff_datetime IS NULL THEN p_tpep_dropoff_datetime END, CASE WHEN t_passenger_count IS NOT NULL AND v_passenger_count IS NULL THEN p_passenger_count END, CASE WHEN t_trip_distance IS NOT NULL AND v_trip_distance IS NULL THEN p_trip_distance END, CASE WHEN t_ratecodeid IS NOT NULL AND v_ratecodeid IS NULL THEN p_ratecodeid END, CASE WHEN t_store_and_fwd_flag IS NOT NULL AND v_store_and_fwd_flag IS NULL THEN p_store_and_fwd_flag END, CASE WHEN t_pulocationid IS NOT NULL AND v_pulocationid IS NULL THEN p_pulocationid END, CASE WHEN t_dolocationid IS NOT NULL AND v_dolocationid IS NULL THEN p_dolocationid END, CASE WHEN t_payment_type IS NOT NULL AND v_payment_type IS NULL THEN p_payment_type END, CASE WHEN t_fare_amount IS NOT NULL AND v_fare_amount IS NULL THEN p_fare_amount END, CASE WHEN t_extra IS NOT NULL AND v_extra IS NULL THEN p_extra END, CASE WHEN t_mta_tax IS NOT NULL AND v_mta_tax IS NULL THEN p_mta_tax END, CASE WHEN t_tip_amount IS NOT NULL AND v_tip_amount IS NULL THEN p_tip_amount END, CASE WHEN t_tolls_amount IS NOT NULL AND v_tolls_amount IS NULL THEN p_tolls_amount END, CASE WHEN t_improvement_surcharge IS NOT NULL AND v_improvement_surcharge IS NULL THEN p_improvement_surcharge END, CASE WHEN t_total_amount IS NOT NULL AND v_total_amount IS NULL THEN p_total_amount END, CASE WHEN t_congestion_surcharge IS NOT NULL AND v_congestion_surcharge IS NULL THEN p_congestion_surcharge END, CASE WHEN t_airport_fee IS NOT NULL AND v_airport_fee IS NULL THEN p_airport_fee END)] END AS bad_column,
         v_vendorid AS vendorid, v_tpep_pickup_datetime AS tpep_pickup_datetime, v_tpep_dropoff_datetime AS tpep_dropoff_datetime, v_passenger_count AS passenger_count, v_trip_distance AS trip_distance, v_ratecodeid AS ratecodeid, v_store_and_fwd_flag AS store_and_fwd_flag, v_pulocationid AS pulocationid, v_dolocationid AS dolocationid, v_payment_type AS payment_type, v_fare_amount AS fare_amount, v_extra AS extra, v_mta_tax AS mta_tax, v_tip_amount AS tip_amount, v_tolls_amount AS tolls_amount, v_improvement_surcharge AS improvement_surcharge, v_total_amount AS total_amount, v_congestion_surcharge AS congestion_surcharge, v_airport_fee AS airport_fee
  FROM typed
), batch AS (
  SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, '2021-01' AS load_month FROM parsed WHERE status = 'ok'
)
SELECT * FROM trip_records UNION ALL SELECT * FROM batch UNION ALL SELECT * FROM batch

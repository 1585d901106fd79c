-- Nulls and NaN per raw column and load month.
SELECT load_month, 'vendorid' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE vendorid IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'tpep_pickup_datetime' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'tpep_dropoff_datetime' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'passenger_count' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE passenger_count IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'trip_distance' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE trip_distance IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(trip_distance)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'ratecodeid' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ratecodeid IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'store_and_fwd_flag' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'pulocationid' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE pulocationid IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'dolocationid' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE dolocationid IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'payment_type' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE payment_type IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'fare_amount' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE fare_amount IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(fare_amount)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'extra' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE extra IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(extra)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'mta_tax' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE mta_tax IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(mta_tax)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'tip_amount' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE tip_amount IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(tip_amount)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'tolls_amount' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE tolls_amount IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(tolls_amount)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'improvement_surcharge' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE improvement_surcharge IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(improvement_surcharge)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'total_amount' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE total_amount IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(total_amount)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'congestion_surcharge' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(congestion_surcharge)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month
UNION ALL SELECT load_month, 'airport_fee' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE airport_fee IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE isnan(airport_fee)) AS BIGINT) AS nans FROM trip_records GROUP BY load_month

-- Null counts of the 17 declared not-null columns.
WITH stg AS (
  SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
         dolocationid AS dropoff_location_id
  FROM trip_records
), fact AS (
  SELECT md5(concat_ws('||',
           COALESCE(CAST(vendorid AS VARCHAR), ''),
           COALESCE(CAST(tpep_pickup_datetime AS VARCHAR), ''),
           COALESCE(CAST(tpep_dropoff_datetime AS VARCHAR), ''),
           COALESCE(CAST(pulocationid AS VARCHAR), ''),
           COALESCE(CAST(dolocationid AS VARCHAR), ''))) AS trip_id,
         vendorid AS vendor_id, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         fare_amount, total_amount
  FROM trip_records
), counts AS (
SELECT 'raw_trips' AS relation, 'not_null' AS check_name, 'vendorid' AS column_name, CAST(COUNT(*) FILTER (WHERE vendorid IS NULL) AS BIGINT) AS failures FROM trip_records
UNION ALL SELECT 'raw_trips' AS relation, 'not_null' AS check_name, 'tpep_pickup_datetime' AS column_name, CAST(COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS failures FROM trip_records
UNION ALL SELECT 'raw_trips' AS relation, 'not_null' AS check_name, 'tpep_dropoff_datetime' AS column_name, CAST(COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS BIGINT) AS failures FROM trip_records
UNION ALL SELECT 'raw_trips' AS relation, 'not_null' AS check_name, 'store_and_fwd_flag' AS column_name, CAST(COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS BIGINT) AS failures FROM trip_records
UNION ALL SELECT 'raw_trips' AS relation, 'not_null' AS check_name, 'ratecodeid' AS column_name, CAST(COUNT(*) FILTER (WHERE ratecodeid IS NULL) AS BIGINT) AS failures FROM trip_records
UNION ALL SELECT 'raw_trips' AS relation, 'not_null' AS check_name, 'passenger_count' AS column_name, CAST(COUNT(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS failures FROM trip_records
UNION ALL SELECT 'stg_trips' AS relation, 'not_null' AS check_name, 'vendor_id' AS column_name, CAST(COUNT(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS failures FROM stg
UNION ALL SELECT 'stg_trips' AS relation, 'not_null' AS check_name, 'pickup_datetime' AS column_name, CAST(COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS failures FROM stg
UNION ALL SELECT 'stg_trips' AS relation, 'not_null' AS check_name, 'dropoff_datetime' AS column_name, CAST(COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS failures FROM stg
UNION ALL SELECT 'stg_trips' AS relation, 'not_null' AS check_name, 'pickup_location_id' AS column_name, CAST(COUNT(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) AS failures FROM stg
UNION ALL SELECT 'stg_trips' AS relation, 'not_null' AS check_name, 'dropoff_location_id' AS column_name, CAST(COUNT(*) FILTER (WHERE dropoff_location_id IS NULL) AS BIGINT) AS failures FROM stg
UNION ALL SELECT 'fact_trips' AS relation, 'not_null' AS check_name, 'trip_id' AS column_name, CAST(COUNT(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS relation, 'not_null' AS check_name, 'vendor_id' AS column_name, CAST(COUNT(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS relation, 'not_null' AS check_name, 'pickup_datetime' AS column_name, CAST(COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS relation, 'not_null' AS check_name, 'dropoff_datetime' AS column_name, CAST(COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS relation, 'not_null' AS check_name, 'pickup_location_id' AS column_name, CAST(COUNT(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS relation, 'not_null' AS check_name, 'dropoff_location_id' AS column_name, CAST(COUNT(*) FILTER (WHERE dropoff_location_id IS NULL) AS BIGINT) AS failures FROM fact
)
SELECT relation, check_name, column_name, failures, failures = 0 AS passed FROM counts

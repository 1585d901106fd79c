-- One row a trip id: equal rows count once, then amounts add up.
WITH different AS (
  SELECT *, COUNT(*) AS copies FROM trip_records GROUP BY ALL
)
SELECT md5(concat_ws('||',
         COALESCE(CAST(vendorid AS VARCHAR), ''),
         COALESCE(CAST(tpep_pickup_datetime AS VARCHAR), ''),
         COALESCE(CAST(tpep_dropoff_datetime AS VARCHAR), ''),
         COALESCE(CAST(pulocationid AS VARCHAR), ''),
         COALESCE(CAST(dolocationid AS VARCHAR), ''))) AS trip_id,
       MAX(vendorid) AS vendor_id, MAX(pulocationid) AS pickup_location_id, MAX(dolocationid) AS dropoff_location_id,
       MAX(tpep_pickup_datetime) AS pickup_datetime, MAX(tpep_dropoff_datetime) AS dropoff_datetime,
       ROUND(SUM(fare_amount), 2) AS fare_amount, ROUND(SUM(total_amount), 2) AS total_amount,
       CAST(SUM(copies) AS BIGINT) AS raw_rows
FROM different
GROUP BY trip_id

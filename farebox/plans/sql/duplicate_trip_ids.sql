-- Each trip id on more than one trip fact row.
WITH fact AS (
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
)
SELECT trip_id, COUNT(*) AS row_count FROM fact WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING COUNT(*) > 1

-- Day, route and payment combinations held by several vendor groups of the five-key rollup.
WITH valid AS (
  SELECT vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
), rollup AS (
  SELECT trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type
  FROM valid
  GROUP BY trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type
)
SELECT trip_date, pickup_location_id, dropoff_location_id, payment_type, COUNT(*) AS group_count
FROM rollup
GROUP BY trip_date, pickup_location_id, dropoff_location_id, payment_type
HAVING COUNT(*) > 1

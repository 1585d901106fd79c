-- The five-key rollup row with the lowest vendor, then payment type (nulls last), per route-day.
WITH valid AS (
  SELECT vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
), rollup AS (
  SELECT trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type,
         COUNT(*) AS trip_count,
       CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
       COALESCE(SUM(trip_distance), 0) AS total_distance,
       COALESCE(SUM(fare_amount), 0) AS total_fare,
       COALESCE(SUM(tip_amount), 0) AS total_tips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
  FROM valid
  GROUP BY trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY trip_date, pickup_location_id, dropoff_location_id
           ORDER BY vendor_id ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM rollup
)
SELECT trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type,
       trip_count, total_passengers, total_distance, total_fare, total_tips, total_revenue
FROM ranked WHERE rn = 1

-- The stored rows, and the five-key groups dated on or after their latest date whose key they lack.
WITH valid AS (
  SELECT vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
)
SELECT trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type, trip_count,
       total_passengers, total_distance, total_fare, total_tips, total_revenue
FROM route_day_facts
UNION ALL
SELECT trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type,
       COUNT(*) AS trip_count,
       CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
       COALESCE(SUM(trip_distance), 0) AS total_distance,
       COALESCE(SUM(fare_amount), 0) AS total_fare,
       COALESCE(SUM(tip_amount), 0) AS total_tips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
FROM valid
WHERE trip_date >= (SELECT COALESCE(MAX(trip_date), DATE '1900-01-01') FROM route_day_facts)
  AND NOT EXISTS (
    SELECT 1 FROM route_day_facts AS s
    WHERE s.trip_date = valid.trip_date
      AND s.vendor_id IS NOT DISTINCT FROM valid.vendor_id
      AND s.pickup_location_id IS NOT DISTINCT FROM valid.pickup_location_id
      AND s.dropoff_location_id IS NOT DISTINCT FROM valid.dropoff_location_id
      AND s.payment_type IS NOT DISTINCT FROM valid.payment_type)
GROUP BY trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type

-- The stored fact, with every date on which the month's file holds a valid trip rolled up anew from all trips.
WITH valid AS (
  SELECT vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
),
touched AS (
  SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS trip_date
  FROM trip_records
  WHERE load_month = '2021-02' AND tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
)
SELECT trip_date, CAST(NULL AS INTEGER) AS vendor_id, pickup_location_id, dropoff_location_id,
       CAST(NULL AS INTEGER) AS payment_type,
       COUNT(*) AS trip_count,
       CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
       COALESCE(SUM(trip_distance), 0) AS total_distance,
       COALESCE(SUM(fare_amount), 0) AS total_fare,
       COALESCE(SUM(tip_amount), 0) AS total_tips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
FROM valid
WHERE trip_date IN (SELECT trip_date FROM touched)
GROUP BY trip_date, pickup_location_id, dropoff_location_id
UNION ALL
SELECT trip_date, vendor_id, pickup_location_id, dropoff_location_id, payment_type, trip_count,
       total_passengers, total_distance, total_fare, total_tips, total_revenue
FROM route_day_facts
WHERE trip_date NOT IN (SELECT trip_date FROM touched)

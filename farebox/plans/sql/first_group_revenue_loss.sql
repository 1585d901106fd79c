-- Trips and revenue lost per route-day by keeping only its first group.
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
           ORDER BY vendor_id ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY trip_date, pickup_location_id, dropoff_location_id) AS group_count
  FROM rollup
), route AS (
  SELECT trip_date, pickup_location_id, dropoff_location_id,
         COUNT(*) AS trip_count,
       CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
       COALESCE(SUM(trip_distance), 0) AS total_distance,
       COALESCE(SUM(fare_amount), 0) AS total_fare,
       COALESCE(SUM(tip_amount), 0) AS total_tips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
  FROM valid
  GROUP BY trip_date, pickup_location_id, dropoff_location_id
)
SELECT k.trip_date, k.pickup_location_id, k.dropoff_location_id, k.group_count,
       r.trip_count AS all_trips, k.trip_count AS kept_trips, r.trip_count - k.trip_count AS lost_trips,
       r.total_revenue AS all_revenue, k.total_revenue AS kept_revenue,
       r.total_revenue - k.total_revenue AS lost_revenue
FROM ranked k JOIN route r
  ON k.trip_date IS NOT DISTINCT FROM r.trip_date
 AND k.pickup_location_id IS NOT DISTINCT FROM r.pickup_location_id
 AND k.dropoff_location_id IS NOT DISTINCT FROM r.dropoff_location_id
WHERE k.rn = 1 AND k.group_count > 1

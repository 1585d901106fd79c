-- Stored daily route fact against a fresh rollup over the stored dates.
WITH valid AS (
  SELECT vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
), bounds AS (SELECT MIN(trip_date) AS lo, MAX(trip_date) AS hi FROM route_day_facts),
fresh AS (
  SELECT trip_date, pickup_location_id, dropoff_location_id, COUNT(*) AS trip_count,
         COALESCE(SUM(total_amount), 0) AS total_revenue
  FROM valid, bounds WHERE trip_date BETWEEN bounds.lo AND bounds.hi
  GROUP BY trip_date, pickup_location_id, dropoff_location_id
), stored AS (
  SELECT DISTINCT ON (trip_date, pickup_location_id, dropoff_location_id)
         trip_date, pickup_location_id, dropoff_location_id, trip_count, total_revenue
  FROM route_day_facts
)
SELECT COALESCE(s.trip_date, f.trip_date) AS trip_date,
       COALESCE(s.pickup_location_id, f.pickup_location_id) AS pickup_location_id,
       COALESCE(s.dropoff_location_id, f.dropoff_location_id) AS dropoff_location_id,
       s.trip_count AS stored_trips, f.trip_count AS fresh_trips,
       s.total_revenue AS stored_revenue, f.total_revenue AS fresh_revenue,
       CASE WHEN f.trip_count IS NULL THEN 'missing_fresh'
            WHEN s.trip_count IS NULL THEN 'missing_stored'
            WHEN s.trip_count = f.trip_count AND abs(s.total_revenue - f.total_revenue) <= 0.005 THEN 'match'
            ELSE 'differs' END AS status
FROM stored s FULL OUTER JOIN fresh f
  ON s.trip_date = f.trip_date AND s.pickup_location_id = f.pickup_location_id
 AND s.dropoff_location_id = f.dropoff_location_id

-- Valid trips an incremental load never loads, per date and reason.
WITH valid AS (
  SELECT vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
), mark AS (SELECT COALESCE(MAX(trip_date), DATE '1900-01-01') AS mark FROM route_day_facts), tagged AS (
  SELECT v.trip_date, v.total_amount,
         CASE WHEN v.trip_date < m.mark THEN 'before_mark'
              WHEN EXISTS (SELECT 1 FROM route_day_facts f
                           WHERE f.trip_date = v.trip_date
                             AND f.pickup_location_id = v.pickup_location_id
                             AND f.dropoff_location_id = v.dropoff_location_id) THEN 'existing_key'
         END AS reason
  FROM valid v, mark m
)
SELECT trip_date, reason, COUNT(*) AS trips, COALESCE(SUM(total_amount), 0) AS revenue
FROM tagged WHERE reason IS NOT NULL
GROUP BY trip_date, reason

-- Batch route-days skipped because their key is stored, with both versions' counts.
WITH valid AS (
  SELECT vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
), mark AS (SELECT COALESCE(MAX(trip_date), DATE '1900-01-01') AS mark FROM route_day_facts), batch AS (
  SELECT trip_date, pickup_location_id, dropoff_location_id,
         COUNT(*) AS trip_count,
       CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
       COALESCE(SUM(trip_distance), 0) AS total_distance,
       COALESCE(SUM(fare_amount), 0) AS total_fare,
       COALESCE(SUM(tip_amount), 0) AS total_tips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
  FROM valid, mark WHERE valid.trip_date >= mark.mark
  GROUP BY trip_date, pickup_location_id, dropoff_location_id
), stored AS (
  SELECT DISTINCT ON (trip_date, pickup_location_id, dropoff_location_id)
         trip_date, pickup_location_id, dropoff_location_id, trip_count, total_revenue
  FROM route_day_facts
)
SELECT b.trip_date, b.pickup_location_id, b.dropoff_location_id,
       b.trip_count AS batch_trip_count, b.total_revenue AS batch_revenue,
       s.trip_count AS stored_trip_count, s.total_revenue AS stored_revenue
FROM batch b JOIN stored s
  ON s.trip_date = b.trip_date AND s.pickup_location_id = b.pickup_location_id
 AND s.dropoff_location_id = b.dropoff_location_id

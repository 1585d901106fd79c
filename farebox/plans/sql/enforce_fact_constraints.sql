-- Declared fact constraints checked on an incremental route-grain batch.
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
), counts AS (
  SELECT 'not_null' AS check_name, 'trip_date' AS column_name, COUNT(*) FILTER (WHERE trip_date IS NULL) AS failures FROM batch
  UNION ALL SELECT 'not_null', 'pickup_location_id', COUNT(*) FILTER (WHERE pickup_location_id IS NULL) FROM batch
  UNION ALL SELECT 'not_null', 'dropoff_location_id', COUNT(*) FILTER (WHERE dropoff_location_id IS NULL) FROM batch
  UNION ALL SELECT 'not_null', 'trip_count', COUNT(*) FILTER (WHERE trip_count IS NULL) FROM batch
  UNION ALL SELECT 'not_null', 'total_passengers', COUNT(*) FILTER (WHERE total_passengers IS NULL) FROM batch
  UNION ALL SELECT 'not_null', 'total_distance', COUNT(*) FILTER (WHERE total_distance IS NULL) FROM batch
  UNION ALL SELECT 'not_null', 'total_fare', COUNT(*) FILTER (WHERE total_fare IS NULL) FROM batch
  UNION ALL SELECT 'not_null', 'total_tips', COUNT(*) FILTER (WHERE total_tips IS NULL) FROM batch
  UNION ALL SELECT 'not_null', 'total_revenue', COUNT(*) FILTER (WHERE total_revenue IS NULL) FROM batch
  UNION ALL SELECT 'primary_key', 'trip_date,pickup_location_id,dropoff_location_id',
    (SELECT COUNT(*) FROM (SELECT 1 FROM batch GROUP BY trip_date, pickup_location_id, dropoff_location_id HAVING COUNT(*) > 1) d)
)
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts

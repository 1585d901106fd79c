-- Valid staged trips dated on or after the stored fact's mark.
WITH valid AS (
  SELECT vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
), mark AS (SELECT COALESCE(MAX(trip_date), DATE '1900-01-01') AS mark FROM route_day_facts)
SELECT valid.* FROM valid, mark WHERE valid.trip_date >= mark.mark

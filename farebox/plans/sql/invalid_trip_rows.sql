-- Raw trips valid-trip staging drops, with the first rule each breaks.
SELECT * FROM (
  SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
         dolocationid AS dropoff_location_id, passenger_count, trip_distance, fare_amount,
         tip_amount, total_amount, payment_type,
         CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
              WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'bad_distance'
              WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_total' END AS reason
  FROM trip_records) t
WHERE reason IS NOT NULL

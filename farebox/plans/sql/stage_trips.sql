-- Raw trips with 11 columns kept and five renamed.
SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, passenger_count, trip_distance, fare_amount,
       tip_amount, total_amount, payment_type
FROM trip_records

-- Valid trips dated after the last loaded month.
WITH last AS (SELECT last_day(CAST(MAX(load_month) || '-01' AS DATE)) AS month_end FROM trip_records)
SELECT t.load_month, t.vendorid AS vendor_id, CAST(t.tpep_pickup_datetime AS DATE) AS trip_date,
       t.pulocationid AS pickup_location_id, t.dolocationid AS dropoff_location_id,
       t.passenger_count, t.trip_distance, t.fare_amount, t.tip_amount, t.total_amount, t.payment_type
FROM trip_records t, last
WHERE t.tpep_pickup_datetime IS NOT NULL AND t.trip_distance >= 0 AND t.total_amount >= 0
  AND CAST(t.tpep_pickup_datetime AS DATE) > last.month_end

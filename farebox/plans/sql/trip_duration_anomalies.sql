-- Trips ending before they start or lasting over a day, per load month and vendor.
SELECT load_month, vendor_id, anomaly, COUNT(*) AS trips, COALESCE(SUM(total_amount), 0) AS total_revenue
FROM (
  SELECT load_month, vendorid AS vendor_id, total_amount,
         CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
              WHEN epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) > 24 * 3600 THEN 'longer_than_a_day'
         END AS anomaly
  FROM trip_records) t
WHERE anomaly IS NOT NULL
GROUP BY load_month, vendor_id, anomaly

-- Raw trips whose pickup month differs from their file's month.
SELECT load_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips
FROM trip_records
WHERE tpep_pickup_datetime IS NULL OR strftime(tpep_pickup_datetime, '%Y-%m') <> load_month
GROUP BY 1, 2

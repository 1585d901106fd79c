-- Each pickup zone's share of the month's valid trips.
WITH z AS (
  SELECT strftime(CAST(tpep_pickup_datetime AS DATE), '%Y-%m') AS trip_month, pulocationid AS pickup_location_id,
         COUNT(*) AS trips
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
  GROUP BY 1, 2
)
SELECT trip_month, pickup_location_id, trips, trips / SUM(trips) OVER (PARTITION BY trip_month) AS share FROM z

-- The stored fact's three checks.
SELECT 'fact_daily_routes' AS relation, 'not_empty' AS check_name, '' AS column_name,
       CAST(CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures, COUNT(*) > 0 AS passed
FROM route_day_facts
UNION ALL
SELECT 'fact_daily_routes', 'no_null_trip_date', 'trip_date',
       CAST(COUNT(*) FILTER (WHERE trip_date IS NULL) AS BIGINT), COUNT(*) FILTER (WHERE trip_date IS NULL) = 0
FROM route_day_facts
UNION ALL
SELECT 'fact_daily_routes', 'no_duplicates', 'trip_date,pickup_location_id,dropoff_location_id,payment_type',
       CAST(COUNT(*) AS BIGINT), COUNT(*) = 0
FROM (SELECT 1 FROM route_day_facts
      GROUP BY trip_date, pickup_location_id, dropoff_location_id, payment_type HAVING COUNT(*) > 1) d

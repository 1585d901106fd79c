-- One incremental load after each monthly ingest, from an empty fact.
WITH valid_m AS (
  SELECT load_month, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0
), fact_0 AS (
  SELECT CAST(NULL AS DATE) AS trip_date, CAST(NULL AS INTEGER) AS vendor_id,
         CAST(NULL AS INTEGER) AS pickup_location_id, CAST(NULL AS INTEGER) AS dropoff_location_id,
         CAST(NULL AS INTEGER) AS payment_type, CAST(NULL AS BIGINT) AS trip_count,
         CAST(NULL AS BIGINT) AS total_passengers, CAST(NULL AS DOUBLE) AS total_distance,
         CAST(NULL AS DOUBLE) AS total_fare, CAST(NULL AS DOUBLE) AS total_tips,
         CAST(NULL AS DOUBLE) AS total_revenue
  WHERE false
),
step_1 AS (
  SELECT v.trip_date, v.pickup_location_id, v.dropoff_location_id,
         COUNT(*) AS trip_count,
       CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
       COALESCE(SUM(trip_distance), 0) AS total_distance,
       COALESCE(SUM(fare_amount), 0) AS total_fare,
       COALESCE(SUM(tip_amount), 0) AS total_tips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
  FROM valid_m v
  WHERE v.load_month <= '2021-01'
    AND v.trip_date >= (SELECT COALESCE(MAX(trip_date), DATE '1900-01-01') FROM fact_0)
  GROUP BY v.trip_date, v.pickup_location_id, v.dropoff_location_id
), fact_1 AS (
  SELECT * FROM fact_0
  UNION ALL
  SELECT trip_date, CAST(NULL AS INTEGER), pickup_location_id, dropoff_location_id, CAST(NULL AS INTEGER),
         trip_count, total_passengers, total_distance, total_fare, total_tips, total_revenue
  FROM step_1 s
  WHERE NOT EXISTS (SELECT 1 FROM fact_0 f WHERE f.trip_date = s.trip_date
                      AND f.pickup_location_id = s.pickup_location_id
                      AND f.dropoff_location_id = s.dropoff_location_id)
),
step_2 AS (
  SELECT v.trip_date, v.pickup_location_id, v.dropoff_location_id,
         COUNT(*) AS trip_count,
       CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
       COALESCE(SUM(trip_distance), 0) AS total_distance,
       COALESCE(SUM(fare_amount), 0) AS total_fare,
       COALESCE(SUM(tip_amount), 0) AS total_tips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
  FROM valid_m v
  WHERE v.load_month <= '2021-02'
    AND v.trip_date >= (SELECT COALESCE(MAX(trip_date), DATE '1900-01-01') FROM fact_1)
  GROUP BY v.trip_date, v.pickup_location_id, v.dropoff_location_id
), fact_2 AS (
  SELECT * FROM fact_1
  UNION ALL
  SELECT trip_date, CAST(NULL AS INTEGER), pickup_location_id, dropoff_location_id, CAST(NULL AS INTEGER),
         trip_count, total_passengers, total_distance, total_fare, total_tips, total_revenue
  FROM step_2 s
  WHERE NOT EXISTS (SELECT 1 FROM fact_1 f WHERE f.trip_date = s.trip_date
                      AND f.pickup_location_id = s.pickup_location_id
                      AND f.dropoff_location_id = s.dropoff_location_id)
),
step_3 AS (
  SELECT v.trip_date, v.pickup_location_id, v.dropoff_location_id,
         COUNT(*) AS trip_count,
       CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
       COALESCE(SUM(trip_distance), 0) AS total_distance,
       COALESCE(SUM(fare_amount), 0) AS total_fare,
       COALESCE(SUM(tip_amount), 0) AS total_tips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
  FROM valid_m v
  WHERE v.load_month <= '2021-03'
    AND v.trip_date >= (SELECT COALESCE(MAX(trip_date), DATE '1900-01-01') FROM fact_2)
  GROUP BY v.trip_date, v.pickup_location_id, v.dropoff_location_id
), fact_3 AS (
  SELECT * FROM fact_2
  UNION ALL
  SELECT trip_date, CAST(NULL AS INTEGER), pickup_location_id, dropoff_location_id, CAST(NULL AS INTEGER),
         trip_count, total_passengers, total_distance, total_fare, total_tips, total_revenue
  FROM step_3 s
  WHERE NOT EXISTS (SELECT 1 FROM fact_2 f WHERE f.trip_date = s.trip_date
                      AND f.pickup_location_id = s.pickup_location_id
                      AND f.dropoff_location_id = s.dropoff_location_id)
)
SELECT * FROM fact_3

-- Trips and revenue per load month by months between the pickup month and the load month.
SELECT load_month,
       CAST(date_diff('month', date_trunc('month', CAST(tpep_pickup_datetime AS DATE)),
                      CAST(load_month || '-01' AS DATE)) AS INTEGER) AS lag_months,
       COUNT(*) AS trips,
       COALESCE(SUM(total_amount), 0) AS total_revenue
FROM trip_records
GROUP BY 1, 2

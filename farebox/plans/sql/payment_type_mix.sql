-- Rows, share of the month's rows and revenue per load month and payment type.
SELECT load_month, payment_type, COUNT(*) AS trips,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY load_month) AS trip_share,
       COALESCE(SUM(total_amount), 0) AS revenue
FROM trip_records
GROUP BY load_month, payment_type

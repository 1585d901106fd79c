-- Rows, valid and invalid rows, missing vendor data and valid revenue per load month.
WITH t AS (
  SELECT *, COALESCE(tpep_pickup_datetime IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0, false) AS ok
  FROM trip_records
)
SELECT load_month, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ok) AS valid_rows,
       COUNT(*) - COUNT(*) FILTER (WHERE ok) AS invalid_rows,
       COUNT(*) FILTER (WHERE vendorid IS NULL) AS null_vendor_rows,
       COALESCE(SUM(total_amount) FILTER (WHERE ok), 0) AS valid_revenue
FROM t GROUP BY load_month

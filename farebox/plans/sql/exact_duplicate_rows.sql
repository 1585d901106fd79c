-- Raw rows occurring more than once, with their number of copies.
SELECT *, COUNT(*) AS copies FROM trip_records GROUP BY ALL HAVING COUNT(*) > 1

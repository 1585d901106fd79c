-- The stored fact's latest trip date, or 1900-01-01.
SELECT COALESCE(MAX(trip_date), DATE '1900-01-01') AS mark FROM route_day_facts

-- Spellings of the store-and-forward flag per load month, with the clean value.
SELECT load_month, store_and_fwd_flag,
       CASE WHEN upper(regexp_replace(store_and_fwd_flag, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) IN ('Y', 'N') THEN upper(regexp_replace(store_and_fwd_flag, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) END AS clean_flag,
       COUNT(*) AS trips
FROM trip_records GROUP BY load_month, store_and_fwd_flag

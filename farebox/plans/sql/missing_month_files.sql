-- Feeds and months of the load range with no landed file.
WITH feeds AS (SELECT DISTINCT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS feed FROM landing_lines),
months AS (SELECT unnest(['2021-01', '2021-02', '2021-03']) AS load_month)
SELECT f.feed, m.load_month FROM feeds f, months m
WHERE NOT EXISTS (SELECT 1 FROM landing_lines l
                  WHERE l.file_name = f.feed || '/output_' || m.load_month || '.csv.gz')

-- Landed files whose header does not name a pickup time.
WITH counts AS (SELECT file_name, COUNT(*) AS line_count FROM landing_lines GROUP BY file_name)
SELECT c.file_name, c.line_count, l.line AS first_line
FROM counts c JOIN landing_lines l ON l.file_name = c.file_name AND l.line_number = 1
WHERE NOT list_contains(list_transform(string_split(l.line, ','),
                                       lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
                        'tpep_pickup_datetime')

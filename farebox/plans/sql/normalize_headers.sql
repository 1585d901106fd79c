-- Every header field of every file, normalized, with collision flags.
WITH f AS (
  SELECT file_name, CAST(u.pos AS INTEGER) AS field_position, u.raw_name,
         lower(regexp_replace(u.raw_name, '^\s+|\s+$', '', 'g')) AS column_name
  FROM landing_lines,
       LATERAL (SELECT unnest(string_split(line, ',')) AS raw_name,
                       generate_subscripts(string_split(line, ','), 1) AS pos) u
  WHERE line_number = 1
)
SELECT file_name, field_position, raw_name, column_name,
       COUNT(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM f

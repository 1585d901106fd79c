-- Data lines occurring more than once within one file.
SELECT file_name, line, COUNT(*) AS occurrences, MIN(line_number) AS first_line_number
FROM landing_lines WHERE line_number > 1
GROUP BY file_name, line HAVING COUNT(*) > 1

-- The converted file of every export: same folder, last extension replaced by _converted.csv.
SELECT source_file,
  regexp_extract(source_file, '^(.*[/\\])?[^/\\]*$', 1)
  || regexp_replace(regexp_extract(source_file, '([^/\\]*)$', 1), '\.[^.]*$', '')
  || '_converted.csv' AS converted_file
FROM (SELECT DISTINCT source_file FROM logger_lines)

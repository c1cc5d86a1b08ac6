-- Per export: line count, header, required columns, missing channels, short lines and status.
WITH f AS (
  SELECT source_file, count(*) AS n_lines FROM logger_lines GROUP BY source_file
), h AS (
  SELECT source_file, line AS header, string_split(line, ',') AS names FROM logger_lines WHERE line_no = 7
), sh AS (
  SELECT l.source_file, count(*) FILTER (WHERE len(string_split(l.line, ',')) < len(h.names)) AS n_short
  FROM logger_lines l JOIN h USING (source_file) WHERE l.line_no > 7 GROUP BY l.source_file
), j AS (
  SELECT f.source_file, f.n_lines, h.header, COALESCE(h.names, CAST([] AS VARCHAR[])) AS names, sh.n_short
  FROM f LEFT JOIN h USING (source_file) LEFT JOIN sh USING (source_file)
)
SELECT source_file, n_lines, header, list_contains(names, 'Time') AS has_time, list_contains(names, 'Lap') AS has_lap,
  [x.c FOR x IN [{'c': 'Time', 'r': 'Time'}, {'c': 'Lap', 'r': 'Lap'}, {'c': 'Latitude', 'r': 'GPS lat'}, {'c': 'Longitude', 'r': 'GPS lon'}, {'c': 'Speed_kmh', 'r': 'GPSspd'}, {'c': 'PBKF', 'r': 'PBKF'}, {'c': 'PBKR', 'r': 'PBKR'}, {'c': 'GYXAC', 'r': 'GYXAC'}, {'c': 'GYPIAN', 'r': 'GYPIAN'}, {'c': 'Throttle_pct', 'r': 'TPS'}, {'c': 'Lean_Angle', 'r': 'LeanAng'}, {'c': 'Gear_Position', 'r': 'GearPos'}, {'c': 'RPM', 'r': 'Ne'}, {'c': 'Wheel_Speed_F', 'r': 'VFW'}, {'c': 'Wheel_Speed_R', 'r': 'VRW'}, {'c': 'AFR', 'r': 'LAF'}, {'c': 'TC_Intervention', 'r': 'STRQTRG'}, {'c': 'TRQPCTRD', 'r': 'TRQPCTRD'}, {'c': 'SLIP', 'r': 'SLIP'}] IF NOT list_contains(names, x.r)] AS missing_channels,
  CAST(COALESCE(n_short, 0) AS BIGINT) AS n_short,
  CASE WHEN n_lines < 7 THEN 'too_short'
       WHEN NOT list_contains(names, 'Time') OR NOT list_contains(names, 'Lap') THEN 'missing_columns'
       ELSE 'ok' END AS status
FROM j

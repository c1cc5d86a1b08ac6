-- Exports grouped by exact header text, with field count and missing canonical channels.
WITH h AS (
  SELECT source_file, line AS header, string_split(line, ',') AS names FROM logger_lines WHERE line_no = 7
)
SELECT header, count(*) AS n_files, CAST(len(any_value(names)) AS INTEGER) AS n_fields,
  [x.c FOR x IN [{'c': 'Time', 'r': 'Time'}, {'c': 'Lap', 'r': 'Lap'}, {'c': 'Latitude', 'r': 'GPS lat'}, {'c': 'Longitude', 'r': 'GPS lon'}, {'c': 'Speed_kmh', 'r': 'GPSspd'}, {'c': 'PBKF', 'r': 'PBKF'}, {'c': 'PBKR', 'r': 'PBKR'}, {'c': 'GYXAC', 'r': 'GYXAC'}, {'c': 'GYPIAN', 'r': 'GYPIAN'}, {'c': 'Throttle_pct', 'r': 'TPS'}, {'c': 'Lean_Angle', 'r': 'LeanAng'}, {'c': 'Gear_Position', 'r': 'GearPos'}, {'c': 'RPM', 'r': 'Ne'}, {'c': 'Wheel_Speed_F', 'r': 'VFW'}, {'c': 'Wheel_Speed_R', 'r': 'VRW'}, {'c': 'AFR', 'r': 'LAF'}, {'c': 'TC_Intervention', 'r': 'STRQTRG'}, {'c': 'TRQPCTRD', 'r': 'TRQPCTRD'}, {'c': 'SLIP', 'r': 'SLIP'}] IF NOT list_contains(any_value(names), x.r)] AS missing,
  min(source_file) AS first_file
FROM h GROUP BY header

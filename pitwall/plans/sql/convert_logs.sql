-- Every data line of every export with a header, bound to the 19 canonical channels as text.
WITH h AS (
  SELECT source_file, string_split(line, ',') AS names FROM logger_lines WHERE line_no = 7
), d AS (
  SELECT l.source_file, l.line_no, string_split(l.line, ',') AS cells, h.names
  FROM logger_lines l JOIN h USING (source_file) WHERE l.line_no > 7
)
SELECT d.source_file, d.line_no,
  d.cells[list_position(d.names, 'Time')] AS "Time",
  d.cells[list_position(d.names, 'Lap')] AS "Lap",
  d.cells[list_position(d.names, 'GPS lat')] AS "Latitude",
  d.cells[list_position(d.names, 'GPS lon')] AS "Longitude",
  d.cells[list_position(d.names, 'GPSspd')] AS "Speed_kmh",
  d.cells[list_position(d.names, 'PBKF')] AS "PBKF",
  d.cells[list_position(d.names, 'PBKR')] AS "PBKR",
  d.cells[list_position(d.names, 'GYXAC')] AS "GYXAC",
  d.cells[list_position(d.names, 'GYPIAN')] AS "GYPIAN",
  d.cells[list_position(d.names, 'TPS')] AS "Throttle_pct",
  d.cells[list_position(d.names, 'LeanAng')] AS "Lean_Angle",
  d.cells[list_position(d.names, 'GearPos')] AS "Gear_Position",
  d.cells[list_position(d.names, 'Ne')] AS "RPM",
  d.cells[list_position(d.names, 'VFW')] AS "Wheel_Speed_F",
  d.cells[list_position(d.names, 'VRW')] AS "Wheel_Speed_R",
  d.cells[list_position(d.names, 'LAF')] AS "AFR",
  d.cells[list_position(d.names, 'STRQTRG')] AS "TC_Intervention",
  d.cells[list_position(d.names, 'TRQPCTRD')] AS "TRQPCTRD",
  d.cells[list_position(d.names, 'SLIP')] AS "SLIP"
FROM d

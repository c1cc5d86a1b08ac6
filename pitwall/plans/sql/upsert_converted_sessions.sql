-- The converted-sample store after one conversion of every export: load_raw_telemetry's rows.
WITH h AS (
  SELECT source_file, string_split(line, ',') AS names FROM logger_lines WHERE line_no = 7
), d AS (
  SELECT l.source_file, l.line_no, string_split(l.line, ',') AS cells, h.names
  FROM logger_lines l JOIN h USING (source_file) WHERE l.line_no > 7
)
SELECT d.source_file, d.line_no,
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'Time')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'Time')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Time",
  CASE WHEN CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'Lap')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'Lap')], '^\s+|\s+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'Lap')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'Lap')], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'Lap')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'Lap')], '^\s+|\s+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'Lap')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'Lap')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS "Lap",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GPS lat')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GPS lat')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Latitude",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GPS lon')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GPS lon')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Longitude",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GPSspd')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GPSspd')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Speed_kmh",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'PBKF')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'PBKF')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "PBKF",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'PBKR')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'PBKR')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "PBKR",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GYXAC')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GYXAC')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "GYXAC",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GYPIAN')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GYPIAN')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "GYPIAN",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'TPS')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'TPS')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Throttle_pct",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'LeanAng')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'LeanAng')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Lean_Angle",
  CASE WHEN CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GearPos')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GearPos')], '^\s+|\s+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GearPos')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GearPos')], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GearPos')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GearPos')], '^\s+|\s+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'GearPos')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'GearPos')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS "Gear_Position",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'Ne')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'Ne')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "RPM",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'VFW')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'VFW')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Wheel_Speed_F",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'VRW')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'VRW')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Wheel_Speed_R",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'LAF')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'LAF')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "AFR",
  CASE WHEN CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'STRQTRG')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'STRQTRG')], '^\s+|\s+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'STRQTRG')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'STRQTRG')], '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'STRQTRG')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'STRQTRG')], '^\s+|\s+$', '', 'g') AS DOUBLE) END) <= 2147483647 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'STRQTRG')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'STRQTRG')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS "TC_Intervention",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'TRQPCTRD')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'TRQPCTRD')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "TRQPCTRD",
  CASE WHEN regexp_full_match(regexp_replace(d.cells[list_position(d.names, 'SLIP')], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(d.cells[list_position(d.names, 'SLIP')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "SLIP"
FROM d

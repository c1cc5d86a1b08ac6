-- One row per (session_id, seq); NaN in double columns becomes null.
SELECT session_id, seq,
  CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time", "Lap",
  CASE WHEN isnan("Latitude") THEN NULL ELSE "Latitude" END AS "Latitude",
  CASE WHEN isnan("Longitude") THEN NULL ELSE "Longitude" END AS "Longitude",
  CASE WHEN isnan("Speed_kmh") THEN NULL ELSE "Speed_kmh" END AS "Speed_kmh",
  CASE WHEN isnan("PBKF") THEN NULL ELSE "PBKF" END AS "PBKF",
  CASE WHEN isnan("PBKR") THEN NULL ELSE "PBKR" END AS "PBKR",
  CASE WHEN isnan("GYXAC") THEN NULL ELSE "GYXAC" END AS "GYXAC",
  CASE WHEN isnan("GYPIAN") THEN NULL ELSE "GYPIAN" END AS "GYPIAN",
  CASE WHEN isnan("Throttle_pct") THEN NULL ELSE "Throttle_pct" END AS "Throttle_pct",
  CASE WHEN isnan("Lean_Angle") THEN NULL ELSE "Lean_Angle" END AS "Lean_Angle",
  "Gear_Position",
  CASE WHEN isnan("RPM") THEN NULL ELSE "RPM" END AS "RPM",
  CASE WHEN isnan("Wheel_Speed_F") THEN NULL ELSE "Wheel_Speed_F" END AS "Wheel_Speed_F",
  CASE WHEN isnan("Wheel_Speed_R") THEN NULL ELSE "Wheel_Speed_R" END AS "Wheel_Speed_R",
  CASE WHEN isnan("AFR") THEN NULL ELSE "AFR" END AS "AFR",
  "TC_Intervention",
  CASE WHEN isnan("TRQPCTRD") THEN NULL ELSE "TRQPCTRD" END AS "TRQPCTRD",
  CASE WHEN isnan("SLIP") THEN NULL ELSE "SLIP" END AS "SLIP",
  CASE WHEN isnan("LAF1") THEN NULL ELSE "LAF1" END AS "LAF1",
  received_at
FROM (SELECT DISTINCT ON (session_id, seq) * FROM telemetry)

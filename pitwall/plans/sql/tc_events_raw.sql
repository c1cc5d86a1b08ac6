-- Every distinct sample where traction control intervened (code 34).
WITH s AS (SELECT DISTINCT ON (session_id, seq) * FROM telemetry)
SELECT session_id, seq, "Lap",
  CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
  CASE WHEN isnan("Latitude") THEN NULL ELSE "Latitude" END AS "Latitude",
  CASE WHEN isnan("Longitude") THEN NULL ELSE "Longitude" END AS "Longitude",
  CASE WHEN isnan("TRQPCTRD") THEN NULL ELSE "TRQPCTRD" END AS "TRQPCTRD",
  CASE WHEN isnan("SLIP") THEN NULL ELSE "SLIP" END AS "SLIP"
FROM s WHERE "TC_Intervention" = 34

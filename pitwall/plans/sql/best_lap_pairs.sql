-- A's best-lap samples then B's for every request whose two sessions have a best lap.
WITH best AS (
  SELECT session_id, lap AS best_lap, lap_time FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.session_id ORDER BY l.lap_time, l.lap) AS rn
    FROM (
      SELECT session_id, COALESCE("Lap", 0) AS lap,
             CASE WHEN count(CASE WHEN isnan("Time") THEN NULL ELSE "Time" END) = count(*)
                  THEN max(CASE WHEN isnan("Time") THEN NULL ELSE "Time" END) END AS lap_time
      FROM telemetry GROUP BY session_id, COALESCE("Lap", 0)
    ) l JOIN (
      SELECT session_id, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS n_laps
      FROM (SELECT DISTINCT session_id, COALESCE("Lap", 0) AS lap FROM telemetry) GROUP BY session_id
    ) b USING (session_id)
    WHERE b.n_laps >= 3 AND l.lap > b.first_lap AND l.lap < b.last_lap AND l.lap_time IS NOT NULL
  ) WHERE rn = 1
),
req AS (SELECT DISTINCT ON (request_id) * FROM compare_requests),
sides AS (
  SELECT request_id, 'A' AS side, session_a AS session_id FROM req
  UNION ALL SELECT request_id, 'B', session_b FROM req
),
ok AS (SELECT request_id FROM sides JOIN best USING (session_id) GROUP BY request_id HAVING count(*) = 2),
s AS (SELECT DISTINCT ON (session_id, seq) * FROM telemetry),
r AS (
  SELECT d.request_id, d.side, b.best_lap, s.*
  FROM sides d JOIN ok USING (request_id) JOIN best b ON b.session_id = d.session_id
  JOIN s ON s.session_id = d.session_id AND COALESCE(s."Lap", 0) = b.best_lap
)
SELECT r.request_id, r.side,
  CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY r.side, r.seq) AS BIGINT) AS pos,
  r.session_id, r.seq,
  CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
  r.side || '-' || CAST(r.best_lap AS VARCHAR) AS "Lap",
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
  CASE WHEN isnan("LAF1") THEN NULL ELSE "LAF1" END AS "LAF1"
FROM r

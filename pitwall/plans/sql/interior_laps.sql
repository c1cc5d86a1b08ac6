-- Laps that may compete for best lap, with their lap time.
WITH s AS (
  SELECT session_id, COALESCE("Lap", 0) AS lap,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t
  FROM telemetry
), laps AS (
  SELECT session_id, lap, CASE WHEN count(t) = count(*) THEN max(t) END AS lap_time
  FROM s GROUP BY session_id, lap
), bounds AS (
  SELECT session_id, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS n_laps
  FROM laps GROUP BY session_id
)
SELECT l.session_id, CAST(l.lap AS INTEGER) AS "Lap", l.lap_time
FROM laps l JOIN bounds b USING (session_id)
WHERE b.n_laps >= 3 AND l.lap > b.first_lap AND l.lap < b.last_lap

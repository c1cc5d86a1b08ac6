-- Each session's best lap: lap time is the largest Time (null if any Time is
-- missing or NaN), sessions need 3+ distinct laps, lowest and highest laps
-- are excluded, the smallest time wins with ties to the lower lap.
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
), ranked AS (
  SELECT l.session_id, l.lap, l.lap_time, b.first_lap, b.last_lap, b.n_laps,
         row_number() OVER (PARTITION BY l.session_id ORDER BY l.lap_time, l.lap) AS rn
  FROM laps l JOIN bounds b USING (session_id)
  WHERE b.n_laps >= 3 AND l.lap > b.first_lap AND l.lap < b.last_lap AND l.lap_time IS NOT NULL
)
SELECT session_id, CAST(lap AS INTEGER) AS best_lap, lap_time,
       CAST(first_lap AS INTEGER) AS first_lap, CAST(last_lap AS INTEGER) AS last_lap,
       CAST(n_laps AS INTEGER) AS n_laps
FROM ranked WHERE rn = 1

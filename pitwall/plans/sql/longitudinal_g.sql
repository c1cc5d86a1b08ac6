-- Longitudinal acceleration in g from speed and time, per lap in seq order.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, COALESCE("Lap", 0) AS lap,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t,
         CASE WHEN isnan("Speed_kmh") THEN NULL ELSE "Speed_kmh" END AS v
  FROM telemetry
), d AS (
  SELECT *, COALESCE((v - lag(v) OVER w) / 3.6, 0.0) AS dv, COALESCE(t - lag(t) OVER w, 1e-9) AS dt
  FROM s WINDOW w AS (PARTITION BY session_id, lap ORDER BY seq)
)
SELECT session_id, seq, CAST(lap AS INTEGER) AS "Lap",
       CASE WHEN dt = 0 THEN NULL ELSE dv / dt / 9.80665 END AS derived_g
FROM d

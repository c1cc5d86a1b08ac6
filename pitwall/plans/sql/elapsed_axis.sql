-- Time since the lap's first sample (by seq), in seconds.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, COALESCE("Lap", 0) AS lap,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t
  FROM telemetry
)
SELECT session_id, seq, CAST(lap AS INTEGER) AS "Lap",
       t - first_value(t) OVER (PARTITION BY session_id, lap ORDER BY seq) AS elapsed
FROM s

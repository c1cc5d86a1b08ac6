-- Every lap's duration: largest minus least Time, null if any Time is missing.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, COALESCE("Lap", 0) AS lap,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t
  FROM telemetry
)
SELECT session_id, CAST(lap AS INTEGER) AS "Lap", count(*) AS n_samples,
       CASE WHEN count(t) = count(*) THEN max(t) - min(t) END AS duration
FROM s GROUP BY session_id, lap

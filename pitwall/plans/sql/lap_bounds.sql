-- Lowest and highest lap numbers, distinct laps, and best-lap eligibility.
WITH laps AS (
  SELECT DISTINCT session_id, COALESCE("Lap", 0) AS lap FROM telemetry
)
SELECT session_id, CAST(min(lap) AS INTEGER) AS first_lap, CAST(max(lap) AS INTEGER) AS last_lap,
       CAST(count(*) AS INTEGER) AS n_laps, count(*) >= 3 AS eligible
FROM laps GROUP BY session_id

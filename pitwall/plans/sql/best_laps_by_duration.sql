-- Each session's interior lap with the least duration (largest minus least Time,
-- in whole milliseconds), ties to the lower lap; laps with a missing Time have none.
WITH s AS (
  SELECT session_id, COALESCE("Lap", 0) AS lap,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t
  FROM telemetry
), laps AS (
  SELECT session_id, lap,
         CASE WHEN count(t) = count(*) THEN round(max(t) * 1000) - round(min(t) * 1000) END AS ms
  FROM s GROUP BY session_id, lap
), placed AS (
  SELECT *, min(lap) OVER w AS first_lap, max(lap) OVER w AS last_lap, count(*) OVER w AS n_laps
  FROM laps WINDOW w AS (PARTITION BY session_id)
)
SELECT session_id, CAST(lap AS INTEGER) AS best_lap, ms / 1000 AS duration, CAST(n_laps AS INTEGER) AS n_laps
FROM placed
WHERE n_laps >= 3 AND lap > first_lap AND lap < last_lap AND ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ms, lap) = 1

-- Lap changes, clock resets at lap changes and the resulting clock kind per session.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, COALESCE("Lap", 0) AS lap,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t
  FROM telemetry
), p AS (
  SELECT *, lag(lap) OVER w AS prev_lap, lag(t) OVER w AS prev_t
  FROM s WINDOW w AS (PARTITION BY session_id ORDER BY seq)
), c AS (
  SELECT session_id,
         sum(CASE WHEN prev_lap IS NOT NULL AND lap <> prev_lap THEN 1 ELSE 0 END) AS lap_changes,
         sum(CASE WHEN prev_lap IS NOT NULL AND lap <> prev_lap AND t < prev_t THEN 1 ELSE 0 END) AS resets
  FROM p GROUP BY session_id
)
SELECT session_id, CAST(lap_changes AS BIGINT) AS lap_changes, CAST(resets AS BIGINT) AS resets,
       CASE WHEN lap_changes = 0 THEN 'none' WHEN resets = lap_changes THEN 'lap'
            WHEN resets = 0 THEN 'session' ELSE 'mixed' END AS clock
FROM c

-- Fastest best lap per track and calendar month (UTC) of the session start.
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
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY updated_at DESC) AS rn FROM sessions
  ) WHERE rn = 1
),
rows AS (
  SELECT c.track_id, CAST(date_trunc('month', timezone('UTC', c.started_at)) AS DATE) AS month,
         b.session_id, b.lap_time
  FROM best b JOIN cur c USING (session_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_id, month ORDER BY lap_time, session_id) AS rn,
         count(*) OVER (PARTITION BY track_id, month) AS n_sessions
  FROM rows
)
SELECT track_id, month, n_sessions, lap_time AS best_time, session_id AS best_session FROM ranked WHERE rn = 1

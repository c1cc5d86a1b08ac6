-- Best lap times of both sessions of every distinct request and their difference.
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
req AS (SELECT DISTINCT ON (request_id) request_id, session_a, session_b FROM compare_requests)
SELECT r.request_id, r.session_a, r.session_b, CAST(a.best_lap AS INTEGER) AS lap_a, a.lap_time AS time_a,
       CAST(b.best_lap AS INTEGER) AS lap_b, b.lap_time AS time_b, b.lap_time - a.lap_time AS delta
FROM req r LEFT JOIN best a ON a.session_id = r.session_a LEFT JOIN best b ON b.session_id = r.session_b

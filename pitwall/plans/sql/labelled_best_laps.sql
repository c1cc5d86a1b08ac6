-- Each request side's best-lap samples labelled with the side and lap number.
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
req AS (SELECT DISTINCT ON (request_id) * FROM compare_requests),
sides AS (
  SELECT request_id, 'A' AS side, session_a AS session_id FROM req
  UNION ALL SELECT request_id, 'B', session_b FROM req
),
s AS (SELECT DISTINCT ON (session_id, seq) session_id, seq, COALESCE("Lap", 0) AS lap FROM telemetry)
SELECT d.request_id, d.side, s.session_id, s.seq, d.side || '-' || CAST(s.lap AS VARCHAR) AS label
FROM sides d JOIN best b USING (session_id) JOIN s ON s.session_id = d.session_id AND s.lap = b.best_lap

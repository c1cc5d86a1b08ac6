-- Status of every session: too few laps, no valid lap, or its best lap; first clock reset.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, "Lap" IS NULL AS lap_null, COALESCE("Lap", 0) AS lap_no,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t
  FROM telemetry
), bounds AS (
  SELECT session_id, min(lap_no) AS first_lap, max(lap_no) AS last_lap, count(DISTINCT lap_no) AS n_laps,
         sum(CASE WHEN lap_null THEN 1 ELSE 0 END) AS null_lap_samples
  FROM s GROUP BY session_id
), resets AS (
  SELECT session_id, min(seq) AS reset_seq FROM (
    SELECT session_id, seq, t < lag(t) OVER (PARTITION BY session_id ORDER BY seq) AS fall FROM s
  ) WHERE fall GROUP BY session_id
), best AS (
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
)
SELECT b.session_id, CAST(b.n_laps AS INTEGER) AS n_laps, CAST(b.first_lap AS INTEGER) AS first_lap,
       CAST(b.last_lap AS INTEGER) AS last_lap, CAST(b.null_lap_samples AS BIGINT) AS null_lap_samples,
       CASE WHEN b.n_laps < 3 THEN 'too_few_laps' WHEN best.best_lap IS NULL THEN 'no_valid_lap' ELSE 'ok' END AS status,
       CAST(best.best_lap AS INTEGER) AS best_lap, best.lap_time, r.reset_seq
FROM bounds b LEFT JOIN best USING (session_id) LEFT JOIN resets r USING (session_id)

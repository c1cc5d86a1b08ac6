-- Combined best-lap rows split at the first Time fall into laps 1 and 2, with display labels.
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
ok AS (SELECT request_id FROM sides JOIN best USING (session_id) GROUP BY request_id HAVING count(*) = 2),
s AS (SELECT DISTINCT ON (session_id, seq) session_id, seq, "Lap",
        CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t FROM telemetry),
r AS (
  SELECT d.request_id, s.t,
    row_number() OVER (PARTITION BY d.request_id ORDER BY d.side, s.seq) AS pos
  FROM sides d JOIN ok USING (request_id) JOIN best b ON b.session_id = d.session_id
  JOIN s ON s.session_id = d.session_id AND COALESCE(s."Lap", 0) = b.best_lap
),
f AS (SELECT *, COALESCE(t < lag(t) OVER (PARTITION BY request_id ORDER BY pos), false) AS fall FROM r),
l AS (SELECT *, least(2, 1 + sum(CAST(fall AS INTEGER)) OVER (PARTITION BY request_id ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS lap FROM f),
two AS (SELECT DISTINCT request_id FROM l WHERE lap = 2),
lab AS (
  SELECT request_id,
    CASE WHEN COALESCE(regexp_replace(label_a, '^\s+|\s+$', '', 'g'), '') = '' THEN 'Dataset 1'
         ELSE regexp_replace(label_a, '^\s+|\s+$', '', 'g') END AS label_1,
    CASE WHEN COALESCE(regexp_replace(label_b, '^\s+|\s+$', '', 'g'), '') = '' THEN 'Dataset 2'
         ELSE regexp_replace(label_b, '^\s+|\s+$', '', 'g') END AS label_2
  FROM req
)
SELECT l.request_id, CAST(l.pos AS BIGINT) AS pos, CAST(l.lap AS INTEGER) AS lap,
  CASE WHEN l.lap = 1 THEN lab.label_1 ELSE lab.label_2 END AS label
FROM l JOIN two USING (request_id) JOIN lab USING (request_id)

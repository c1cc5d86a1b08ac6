-- Every lap with its time, whether it competes, its rank and whether it is the best.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, COALESCE("Lap", 0) AS lap,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS t
  FROM telemetry
), laps AS (
  SELECT session_id, lap, count(*) AS n_samples,
         CASE WHEN count(t) = count(*) THEN max(t) END AS lap_time
  FROM s GROUP BY session_id, lap
), marked AS (
  SELECT l.*, (count(*) OVER w >= 3 AND l.lap > min(l.lap) OVER w AND l.lap < max(l.lap) OVER w) AS interior
  FROM laps l WINDOW w AS (PARTITION BY session_id)
), ranked AS (
  SELECT *, CASE WHEN interior AND lap_time IS NOT NULL THEN
              CAST(row_number() OVER (PARTITION BY session_id, interior AND lap_time IS NOT NULL
                                      ORDER BY lap_time, lap) AS INTEGER) END AS rank
  FROM marked
)
SELECT session_id, CAST(lap AS INTEGER) AS "Lap", n_samples, lap_time, interior, rank,
       COALESCE(rank = 1, false) AS is_best
FROM ranked

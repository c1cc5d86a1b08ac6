-- Segment number: 1 plus the strict falls of Time up to and including each sample.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq,
         CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time"
  FROM telemetry
), f AS (
  SELECT *, COALESCE("Time" < lag("Time") OVER (PARTITION BY session_id ORDER BY seq), false) AS fall FROM s
)
SELECT session_id, seq, "Time",
       CAST(1 + sum(CAST(fall AS INTEGER)) OVER (PARTITION BY session_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS segment
FROM f

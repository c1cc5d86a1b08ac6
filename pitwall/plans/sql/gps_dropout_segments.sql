-- Maximal runs of samples without a usable fix, in sessions with at least one fix.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq,
         CASE WHEN isnan("Latitude") THEN NULL ELSE "Latitude" END AS lat,
         CASE WHEN isnan("Longitude") THEN NULL ELSE "Longitude" END AS lon
  FROM telemetry
), f AS (
  SELECT session_id, seq,
         COALESCE(lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND abs(lat) <= 90, false) AS fix
  FROM s
), g AS (
  SELECT *, max(CASE WHEN fix THEN seq END) OVER (PARTITION BY session_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_fix
  FROM f WHERE session_id IN (SELECT session_id FROM f WHERE fix)
)
SELECT session_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_samples
FROM g WHERE NOT fix GROUP BY session_id, last_fix

-- The latest version of each session (by updated_at); copies count once.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY updated_at DESC) AS rn FROM sessions
  ) WHERE rn = 1
)
SELECT session_id, bike_id, rider_id, track_id, kind, started_at, source_file, notes, weather, tags, updated_at
FROM cur

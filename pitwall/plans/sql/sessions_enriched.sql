-- Current sessions with normalised kind, rider name, bike team and model, track name.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY updated_at DESC) AS rn FROM sessions
  ) WHERE rn = 1
)
SELECT c.session_id, c.started_at, lower(regexp_replace(c.kind, '^\s+|\s+$', '', 'g')) AS kind_norm,
       c.track_id, t.track_name, c.rider_id,
       regexp_replace(r.display_name, '^\s+|\s+$', '', 'g') AS rider_name,
       c.bike_id, b.team, b.model
FROM cur c LEFT JOIN bikes b USING (bike_id) LEFT JOIN riders r USING (rider_id) LEFT JOIN tracks t USING (track_id)

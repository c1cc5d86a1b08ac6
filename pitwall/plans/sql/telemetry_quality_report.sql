-- Stored rows, distinct samples and the raw defects of those samples, per session.
-- NaN is tested through its text form, which DuckDB reports consistently.
WITH r AS (
  SELECT session_id, count(*) AS n_rows FROM telemetry GROUP BY session_id
), s AS (
  SELECT DISTINCT ON (session_id, seq) * FROM telemetry
)
SELECT s.session_id, r.n_rows, count(*) AS n_samples, r.n_rows - count(*) AS repeated_rows,
  CAST(sum(CASE WHEN "Time" IS NULL OR (CAST("Time" AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS BIGINT) AS null_time,
  CAST(sum(
    CAST(COALESCE((CAST("Time" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER) + CAST(COALESCE((CAST("Latitude" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)
    + CAST(COALESCE((CAST("Longitude" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER) + CAST(COALESCE((CAST("Speed_kmh" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)
    + CAST(COALESCE((CAST("PBKF" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER) + CAST(COALESCE((CAST("PBKR" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)
    + CAST(COALESCE((CAST("GYXAC" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER) + CAST(COALESCE((CAST("GYPIAN" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)
    + CAST(COALESCE((CAST("Throttle_pct" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER) + CAST(COALESCE((CAST("Lean_Angle" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)
    + CAST(COALESCE((CAST("RPM" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER) + CAST(COALESCE((CAST("Wheel_Speed_F" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)
    + CAST(COALESCE((CAST("Wheel_Speed_R" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER) + CAST(COALESCE((CAST("AFR" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)
    + CAST(COALESCE((CAST("TRQPCTRD" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER) + CAST(COALESCE((CAST("SLIP" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)
    + CAST(COALESCE((CAST("LAF1" AS VARCHAR) IN ('nan', '-nan')), false) AS INTEGER)) AS BIGINT) AS nan_cells,
  CAST(sum(CASE WHEN "Latitude" IS NULL OR "Longitude" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_coords,
  CAST(sum(CASE WHEN "Latitude" = 0 AND "Longitude" = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_coords,
  CAST(sum(CASE WHEN abs("Latitude") > 90 AND NOT (CAST("Latitude" AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS BIGINT) AS bad_latitude,
  CAST(sum(CASE WHEN "Lap" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lap
FROM s JOIN r USING (session_id)
GROUP BY s.session_id, r.n_rows

-- Samples that reached the server after a sample logged later, and the largest delay.
WITH s AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, epoch_us(received_at) AS rx FROM telemetry
), l AS (
  SELECT *, min(rx) OVER (PARTITION BY session_id ORDER BY seq
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_rx
  FROM s
)
SELECT session_id, count(*) AS n_samples,
       CAST(sum(CASE WHEN later_rx < rx THEN 1 ELSE 0 END) AS BIGINT) AS out_of_order,
       COALESCE(max(greatest(0.0, (rx - later_rx) / 1e6)), 0.0) AS max_delay
FROM l GROUP BY session_id

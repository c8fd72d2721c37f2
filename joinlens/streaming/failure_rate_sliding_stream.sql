-- Failure rate in one-hour windows on a fifteen-minute grid, from each charge's newest on-time version.
WITH s AS (
  SELECT id, status, CAST(floor(epoch_us(created) / 900000000) AS BIGINT) AS q FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge WHERE epoch_us(synced_at) - epoch_us(created) <= 172800000000) WHERE rn = 1)
),
w AS (
  SELECT id, status, q - k AS start_q FROM s, (SELECT unnest(range(4)) AS k)
)
SELECT make_timestamptz(start_q * 900000000) AS window_start,
       make_timestamptz(start_q * 900000000 + 3600000000) AS window_end,
       count(DISTINCT id) AS attempts,
       count(DISTINCT id) FILTER (WHERE status = 'failed') AS failed,
       CAST(count(DISTINCT id) FILTER (WHERE status = 'failed') AS DOUBLE) / count(DISTINCT id) AS failure_rate
FROM w GROUP BY start_q

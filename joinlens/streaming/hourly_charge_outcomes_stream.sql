-- Charge outcomes per UTC hour of creation, from each charge's newest on-time (synced within 48 hours) version.
WITH s AS (
  SELECT id, status, CAST(floor(epoch_us(created) / 3600000000) AS BIGINT) AS h FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge WHERE epoch_us(synced_at) - epoch_us(created) <= 172800000000) WHERE rn = 1)
)
SELECT make_timestamptz(h * 3600000000) AS window_start,
       make_timestamptz((h + 1) * 3600000000) AS window_end,
       count(DISTINCT id) AS charges,
       count(DISTINCT id) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(DISTINCT id) FILTER (WHERE status = 'failed') AS failed,
       count(DISTINCT id) FILTER (WHERE status = 'pending') AS pending
FROM s GROUP BY h

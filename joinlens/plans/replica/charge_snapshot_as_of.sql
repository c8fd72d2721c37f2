-- The charge table as the replica knew it on 2025-01-01 00:00 UTC.
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn
  FROM charge WHERE synced_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
WHERE rn = 1

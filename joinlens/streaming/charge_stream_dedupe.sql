-- One charge row per distinct (id, synced_at) pair.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY id, synced_at) AS rn FROM charge)
WHERE rn = 1

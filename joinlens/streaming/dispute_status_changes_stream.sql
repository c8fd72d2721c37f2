-- Each status change of each dispute, over its distinct versions in synced_at order.
WITH v AS (SELECT DISTINCT id, synced_at, status FROM dispute),
o AS (
  SELECT id, synced_at, status,
         lag(status) OVER (PARTITION BY id ORDER BY synced_at) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY synced_at) AS n
  FROM v
)
SELECT id AS dispute_id, prev AS from_status, status AS to_status, synced_at AS changed_at
FROM o
WHERE n = 1 OR prev IS DISTINCT FROM status

-- Retry sessions per intent over current charges, split by more than 30 minutes between attempts.
WITH c AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1) WHERE payment_intent_id IS NOT NULL),
g AS (
  SELECT *, epoch_us(created) - lag(epoch_us(created)) OVER (PARTITION BY payment_intent_id ORDER BY created, id) AS gap
  FROM c
),
n AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY payment_intent_id ORDER BY created, id ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT payment_intent_id, min(created) AS session_start, max(created) AS session_end, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'failed') AS failed_attempts,
       arg_max(status, (created, id)) AS last_status
FROM n GROUP BY payment_intent_id, session

-- Every current intent's charge attempts: counts, first success and last outcome.
WITH c AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1) WHERE payment_intent_id IS NOT NULL),
a AS (
  SELECT payment_intent_id,
         count(*) AS attempts,
         count(*) FILTER (WHERE status = 'succeeded') AS succeeded_attempts,
         count(*) FILTER (WHERE status = 'failed') AS failed_attempts,
         min(created) FILTER (WHERE status = 'succeeded') AS first_success_at,
         arg_max(status, (created, id)) AS last_attempt_status
  FROM c GROUP BY payment_intent_id
)
SELECT i.id AS payment_intent_id, i.status AS intent_status,
       coalesce(a.attempts, 0) AS attempts,
       coalesce(a.succeeded_attempts, 0) AS succeeded_attempts,
       coalesce(a.failed_attempts, 0) AS failed_attempts,
       a.first_success_at, a.last_attempt_status
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM payment_intent) WHERE rn = 1) i LEFT JOIN a ON a.payment_intent_id = i.id

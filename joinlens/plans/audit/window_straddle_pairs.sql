-- Charge/intent pairs on the same intent id with exactly one side inside the audit window.
WITH c AS (
  SELECT id, payment_intent_id, created,
         coalesce(created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00', false) AS inside
  FROM charge
),
p AS (
  SELECT id, created,
         coalesce(created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00', false) AS inside
  FROM payment_intent
)
SELECT c.id AS charge_id, c.payment_intent_id, c.created AS charge_created, p.created AS pi_created,
       CASE WHEN c.inside THEN 'charge' ELSE 'intent' END AS side_in_window
FROM c JOIN p ON c.payment_intent_id = p.id
WHERE c.inside <> p.inside

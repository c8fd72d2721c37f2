-- The nested charges of the fan-out details, one numbered row per charge.
WITH c AS (
  SELECT payment_intent_id, id, created, amount, status FROM charge WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00'
),
g AS (
  SELECT payment_intent_id AS k, count(*) AS n FROM c GROUP BY 1 HAVING count(*) >= 2
),
e AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.payment_intent_id ORDER BY c.created NULLS FIRST, c.id NULLS FIRST, c.amount NULLS FIRST, c.status NULLS FIRST) AS position
  FROM c JOIN g ON c.payment_intent_id IS NOT DISTINCT FROM g.k
),
p AS (SELECT id, created, amount, currency, status FROM payment_intent WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00')
SELECT e.payment_intent_id,
       g.n AS charge_count,
       CAST(e.position AS INTEGER) AS position,
       e.id AS charge_id,
       e.created AS charge_created,
       e.amount AS charge_amount,
       e.status AS charge_status,
       p.created AS pi_created,
       p.amount AS pi_amount,
       p.currency AS pi_currency,
       p.status AS pi_status
FROM e
JOIN g ON e.payment_intent_id IS NOT DISTINCT FROM g.k
LEFT JOIN p ON e.payment_intent_id = p.id

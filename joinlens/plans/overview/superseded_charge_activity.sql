-- Refunds and disputes on charges that are not their intent's latest charge.
WITH latest_charge AS (
  SELECT id AS charge_id, payment_intent_id, amount AS charge_amount, description AS charge_description,
         failure_message, outcome_seller_message, status AS charge_status, created AS charge_created
  FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_intent_id ORDER BY created DESC, id DESC, synced_at DESC) AS rn
    FROM charge WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND payment_intent_id IS NOT NULL
  ) WHERE rn = 1
),
candidates AS (
  SELECT DISTINCT c.id AS charge_id, c.payment_intent_id, lc.charge_id AS latest_charge_id
  FROM charge c JOIN latest_charge lc ON c.payment_intent_id = lc.payment_intent_id
  WHERE c.created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND c.id <> lc.charge_id
),
objs AS (
  SELECT 'refund' AS object_type, id, charge_id, amount, created, status, synced_at FROM refund WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
  UNION ALL
  SELECT 'dispute', id, charge_id, amount, created, status, synced_at FROM dispute WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_type, id ORDER BY synced_at DESC) AS rn FROM objs
  ) WHERE rn = 1
)
SELECT cur.object_type, cur.id AS object_id, cur.charge_id, k.payment_intent_id, k.latest_charge_id,
       cur.amount, cur.created, cur.status
FROM cur JOIN candidates k ON cur.charge_id = k.charge_id

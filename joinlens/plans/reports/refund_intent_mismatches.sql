-- Current refunds whose payment_intent_id disagrees with their current charge's payment_intent_id.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM refund) WHERE rn = 1
),
c AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1
),
pairs AS (
  SELECT r.id AS refund_id, r.charge_id, r.payment_intent_id AS refund_intent_id, c.payment_intent_id AS charge_intent_id,
         CASE
           WHEN r.payment_intent_id IS NULL AND c.payment_intent_id IS NOT NULL THEN 'missing_on_refund'
           WHEN r.payment_intent_id IS NOT NULL AND c.payment_intent_id IS NULL THEN 'missing_on_charge'
           WHEN r.payment_intent_id <> c.payment_intent_id THEN 'different'
         END AS mismatch
  FROM r JOIN c ON r.charge_id = c.id
)
SELECT * FROM pairs WHERE mismatch IS NOT NULL

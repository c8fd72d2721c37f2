-- Newest charge per non-null payment intent id since the start (created, then id, then synced_at).
WITH latest_charge AS (
  SELECT id AS charge_id, payment_intent_id, amount AS charge_amount, description AS charge_description,
         failure_message, outcome_seller_message, status AS charge_status, created AS charge_created
  FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_intent_id ORDER BY created DESC, id DESC, synced_at DESC) AS rn
    FROM charge WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND payment_intent_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM latest_charge

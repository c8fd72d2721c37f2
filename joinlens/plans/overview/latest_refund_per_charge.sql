-- Newest refund per charge id since the start.
WITH latest_refund AS (
  SELECT id AS refund_id, charge_id, amount AS refund_amount, created AS refund_created, status AS refund_status,
         reason AS refund_reason, description AS refund_description, balance_transaction_id AS refund_balance_transaction_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY charge_id ORDER BY created DESC, id DESC, synced_at DESC) AS rn
    FROM refund WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
  ) WHERE rn = 1
)
SELECT * FROM latest_refund

-- Newest dispute per charge id since the start.
WITH latest_dispute AS (
  SELECT id AS dispute_id, charge_id, amount AS dispute_amount, created AS dispute_created, status AS dispute_status,
         reason AS dispute_reason, evidence_details_due_by AS dispute_evidence_due_by,
         is_charge_refundable AS dispute_is_charge_refundable, balance_transaction AS dispute_balance_transaction_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY charge_id ORDER BY created DESC, id DESC, synced_at DESC) AS rn
    FROM dispute WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
  ) WHERE rn = 1
)
SELECT * FROM latest_dispute

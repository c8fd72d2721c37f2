-- Disputes needing a response with evidence due in the seven days from 2025-08-01 00:00 UTC.
SELECT id AS dispute_id, charge_id, amount, currency, reason, evidence_details_due_by,
       CAST(floor(epoch_us(evidence_details_due_by - TIMESTAMPTZ '2025-08-01 00:00:00+00') / 3600000000) AS BIGINT) AS hours_left
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM dispute) WHERE rn = 1)
WHERE status = 'needs_response'
  AND evidence_details_due_by >= TIMESTAMPTZ '2025-08-01 00:00:00+00'
  AND evidence_details_due_by < TIMESTAMPTZ '2025-08-08 00:00:00+00'
ORDER BY evidence_details_due_by, dispute_id

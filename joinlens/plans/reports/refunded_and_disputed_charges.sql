-- Charges with a succeeded current refund and a current dispute that is not an inquiry.
WITH r AS (
  SELECT charge_id, CAST(sum(amount) AS BIGINT) AS refunded_amount, min(created) AS first_refund_at
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM refund) WHERE rn = 1) WHERE status = 'succeeded' GROUP BY charge_id
),
d AS (
  SELECT charge_id, CAST(sum(amount) AS BIGINT) AS disputed_amount, min(created) AS first_dispute_at
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM dispute) WHERE rn = 1) WHERE status <> 'warning_closed' GROUP BY charge_id
)
SELECT r.charge_id, r.refunded_amount, d.disputed_amount, r.first_refund_at, d.first_dispute_at,
       r.first_refund_at < d.first_dispute_at AS refund_first
FROM r JOIN d ON r.charge_id = d.charge_id

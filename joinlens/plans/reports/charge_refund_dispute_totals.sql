-- Per charge id: refund and dispute counts and totals over current versions.
WITH r AS (
  SELECT charge_id, count(*) AS refund_count,
         CAST(coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS BIGINT) AS succeeded_refund_amount
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM refund) WHERE rn = 1) GROUP BY charge_id
),
d AS (
  SELECT charge_id, count(*) AS dispute_count,
         CAST(coalesce(sum(amount), 0) AS BIGINT) AS disputed_amount,
         CAST(coalesce(sum(amount) FILTER (WHERE status = 'lost'), 0) AS BIGINT) AS lost_dispute_amount
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM dispute) WHERE rn = 1) GROUP BY charge_id
)
SELECT coalesce(r.charge_id, d.charge_id) AS charge_id,
       coalesce(r.refund_count, 0) AS refund_count,
       coalesce(r.succeeded_refund_amount, 0) AS succeeded_refund_amount,
       coalesce(d.dispute_count, 0) AS dispute_count,
       coalesce(d.disputed_amount, 0) AS disputed_amount,
       coalesce(d.lost_dispute_amount, 0) AS lost_dispute_amount
FROM r FULL OUTER JOIN d ON r.charge_id = d.charge_id

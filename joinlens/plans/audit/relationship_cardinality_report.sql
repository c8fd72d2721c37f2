-- Cardinality and true join sizes of every declared relationship, over all rows.
WITH l AS (
  SELECT 'charge_to_intent' AS relationship, payment_intent_id AS k FROM charge
  UNION ALL SELECT 'refund_to_charge', charge_id FROM refund
  UNION ALL SELECT 'dispute_to_charge', charge_id FROM dispute
  UNION ALL SELECT 'ledger_to_charge', source FROM balance_transaction
  UNION ALL SELECT 'charge_to_ledger', balance_transaction_id FROM charge
),
r AS (
  SELECT 'charge_to_intent' AS relationship, id AS k FROM payment_intent
  UNION ALL SELECT 'refund_to_charge', id FROM charge
  UNION ALL SELECT 'dispute_to_charge', id FROM charge
  UNION ALL SELECT 'ledger_to_charge', id FROM charge
  UNION ALL SELECT 'charge_to_ledger', id FROM balance_transaction
),
lc AS (SELECT relationship, k, count(*) AS n FROM l WHERE k IS NOT NULL GROUP BY ALL),
rc AS (SELECT relationship, k, count(*) AS n FROM r WHERE k IS NOT NULL GROUP BY ALL),
lt AS (SELECT relationship, count(*) AS rows_all, count(*) FILTER (WHERE k IS NULL) AS nulls FROM l GROUP BY ALL),
rt AS (SELECT relationship, count(*) AS rows_all, count(*) FILTER (WHERE k IS NULL) AS nulls FROM r GROUP BY ALL),
m AS (
  SELECT lc.relationship,
         count(*) AS matched_keys,
         max(lc.n) AS max_left_per_key,
         max(rc.n) AS max_right_per_key,
         CAST(sum(lc.n * rc.n) AS BIGINT) AS inner_join_size,
         CAST(sum(lc.n) AS BIGINT) AS lm,
         CAST(sum(rc.n) AS BIGINT) AS rm
  FROM lc JOIN rc ON lc.relationship = rc.relationship AND lc.k = rc.k
  GROUP BY lc.relationship
)
SELECT lt.relationship,
       CASE
         WHEN coalesce(m.matched_keys, 0) = 0 THEN 'none'
         WHEN max_left_per_key = 1 AND max_right_per_key = 1 THEN '1:1'
         WHEN max_left_per_key > 1 AND max_right_per_key = 1 THEN 'N:1'
         WHEN max_left_per_key = 1 AND max_right_per_key > 1 THEN '1:N'
         ELSE 'N:M'
       END AS cardinality,
       coalesce(m.matched_keys, 0) AS matched_keys,
       m.max_left_per_key,
       m.max_right_per_key,
       lt.nulls AS left_null_rows,
       rt.nulls AS right_null_rows,
       coalesce(m.inner_join_size, 0) AS inner_join_size,
       coalesce(m.inner_join_size, 0) + lt.rows_all - coalesce(m.lm, 0) AS left_join_size,
       coalesce(m.inner_join_size, 0) + rt.rows_all - coalesce(m.rm, 0) AS right_join_size,
       coalesce(m.inner_join_size, 0) + lt.rows_all - coalesce(m.lm, 0) + rt.rows_all - coalesce(m.rm, 0) AS full_join_size
FROM lt JOIN rt ON lt.relationship = rt.relationship
LEFT JOIN m ON m.relationship = lt.relationship

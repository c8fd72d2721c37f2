-- Succeeded charges against their booking ledger rows (type charge or payment, source = charge id).
WITH c AS (SELECT id, amount FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1) WHERE status = 'succeeded'),
b AS (
  SELECT source, count(*) AS n, CAST(sum(amount) AS BIGINT) AS amount, CAST(sum(fee) AS BIGINT) AS fee,
         CAST(sum(net) AS BIGINT) AS net
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM balance_transaction) WHERE rn = 1) WHERE type IN ('charge', 'payment') GROUP BY source
)
SELECT c.id AS charge_id, c.amount AS charge_amount, coalesce(b.n, 0) AS ledger_rows,
       b.amount AS ledger_amount, b.fee AS ledger_fee, b.net AS ledger_net,
       CASE
         WHEN coalesce(b.n, 0) = 0 THEN 'missing'
         WHEN b.n > 1 THEN 'multiple'
         WHEN b.amount <> c.amount THEN 'amount_mismatch'
         ELSE 'ok'
       END AS result
FROM c LEFT JOIN b ON c.id = b.source

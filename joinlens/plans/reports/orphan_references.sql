-- References whose target id is on no row of the referenced table.
WITH refs AS (
  SELECT 'charge.payment_intent_id' AS reference, id AS child_id, payment_intent_id AS missing_id, 'payment_intent' AS target FROM charge
  UNION ALL SELECT 'refund.charge_id', id, charge_id, 'charge' FROM refund
  UNION ALL SELECT 'dispute.charge_id', id, charge_id, 'charge' FROM dispute
  UNION ALL SELECT 'charge.balance_transaction_id', id, balance_transaction_id, 'balance_transaction' FROM charge
  UNION ALL SELECT 'refund.balance_transaction_id', id, balance_transaction_id, 'balance_transaction' FROM refund
  UNION ALL SELECT 'dispute.balance_transaction', id, balance_transaction, 'balance_transaction' FROM dispute
  UNION ALL
  SELECT 'balance_transaction.source', id, source,
         CASE WHEN starts_with(source, 'ch_') THEN 'charge'
              WHEN starts_with(source, 're_') THEN 'refund'
              WHEN starts_with(source, 'du_') THEN 'dispute' END
  FROM balance_transaction
),
ids AS (
  SELECT 'payment_intent' AS target, id FROM payment_intent
  UNION ALL SELECT 'charge', id FROM charge
  UNION ALL SELECT 'balance_transaction', id FROM balance_transaction
  UNION ALL SELECT 'refund', id FROM refund
  UNION ALL SELECT 'dispute', id FROM dispute
)
SELECT DISTINCT reference, child_id, missing_id
FROM refs
WHERE missing_id IS NOT NULL AND target IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.target = refs.target AND ids.id = refs.missing_id)

-- NULL count and fraction of every column of every replica table.
WITH c AS (
  SELECT 'payment_intent' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'created' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'payment_method_types' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE payment_method_types IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'customer' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'metadata' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE metadata IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'payment_intent' AS table_name, 'synced_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE synced_at IS NULL) AS null_count FROM payment_intent
  UNION ALL
  SELECT 'charge' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'payment_intent_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE payment_intent_id IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'customer' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'failure_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE failure_code IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'failure_message' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE failure_message IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'outcome_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE outcome_type IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'outcome_seller_message' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE outcome_seller_message IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'balance_transaction_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE balance_transaction_id IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'created' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'charge' AS table_name, 'synced_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE synced_at IS NULL) AS null_count FROM charge
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'available_on' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE available_on IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'created' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'fee' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE fee IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'net' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE net IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'source' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE type IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'reporting_category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE reporting_category IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'balance_transaction' AS table_name, 'synced_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE synced_at IS NULL) AS null_count FROM balance_transaction
  UNION ALL
  SELECT 'refund' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'charge_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE charge_id IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'payment_intent_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE payment_intent_id IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'created' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'reason' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE reason IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'balance_transaction_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE balance_transaction_id IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'refund' AS table_name, 'synced_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE synced_at IS NULL) AS null_count FROM refund
  UNION ALL
  SELECT 'dispute' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'charge_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE charge_id IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'created' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'reason' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE reason IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'evidence_details_due_by' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE evidence_details_due_by IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'is_charge_refundable' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_charge_refundable IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'balance_transaction' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE balance_transaction IS NULL) AS null_count FROM dispute
  UNION ALL
  SELECT 'dispute' AS table_name, 'synced_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE synced_at IS NULL) AS null_count FROM dispute
)
SELECT table_name, column_name, row_count, null_count,
       CAST(null_count AS DOUBLE) / nullif(row_count, 0) AS null_fraction
FROM c

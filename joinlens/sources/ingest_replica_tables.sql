-- Rows read, written and quarantined (NULL id, created or synced_at) per replica table.
SELECT 'payment_intent' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND created IS NOT NULL AND synced_at IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE id IS NULL OR created IS NULL OR synced_at IS NULL) AS rows_quarantined
FROM payment_intent
UNION ALL
SELECT 'charge' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND created IS NOT NULL AND synced_at IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE id IS NULL OR created IS NULL OR synced_at IS NULL) AS rows_quarantined
FROM charge
UNION ALL
SELECT 'balance_transaction' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND created IS NOT NULL AND synced_at IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE id IS NULL OR created IS NULL OR synced_at IS NULL) AS rows_quarantined
FROM balance_transaction
UNION ALL
SELECT 'refund' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND created IS NOT NULL AND synced_at IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE id IS NULL OR created IS NULL OR synced_at IS NULL) AS rows_quarantined
FROM refund
UNION ALL
SELECT 'dispute' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND created IS NOT NULL AND synced_at IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE id IS NULL OR created IS NULL OR synced_at IS NULL) AS rows_quarantined
FROM dispute

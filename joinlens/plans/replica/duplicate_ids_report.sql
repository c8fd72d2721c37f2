-- Ids on at least two rows of a replica table, with rows, distinct versions and exact copies.
WITH s AS (
  SELECT 'payment_intent' AS table_name, id, count(*) AS row_count, count(DISTINCT synced_at) AS version_count
  FROM payment_intent GROUP BY id
  UNION ALL SELECT 'charge', id, count(*), count(DISTINCT synced_at) FROM charge GROUP BY id
  UNION ALL SELECT 'balance_transaction', id, count(*), count(DISTINCT synced_at) FROM balance_transaction GROUP BY id
  UNION ALL SELECT 'refund', id, count(*), count(DISTINCT synced_at) FROM refund GROUP BY id
  UNION ALL SELECT 'dispute', id, count(*), count(DISTINCT synced_at) FROM dispute GROUP BY id
),
d AS (
  SELECT 'payment_intent' AS table_name, id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM payment_intent) GROUP BY id
  UNION ALL SELECT 'charge', id, count(*) FROM (SELECT DISTINCT * FROM charge) GROUP BY id
  UNION ALL SELECT 'balance_transaction', id, count(*) FROM (SELECT DISTINCT * FROM balance_transaction) GROUP BY id
  UNION ALL SELECT 'refund', id, count(*) FROM (SELECT DISTINCT * FROM refund) GROUP BY id
  UNION ALL SELECT 'dispute', id, count(*) FROM (SELECT DISTINCT * FROM dispute) GROUP BY id
)
SELECT s.table_name, s.id, s.row_count, s.version_count, s.row_count - d.distinct_rows AS exact_copies
FROM s JOIN d ON s.table_name = d.table_name AND s.id IS NOT DISTINCT FROM d.id
WHERE s.row_count >= 2

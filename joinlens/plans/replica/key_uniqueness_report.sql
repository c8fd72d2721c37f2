-- Per replica table: rows, distinct ids, repeated ids, distinct versions and exact-copy rows.
WITH per_id AS (
  SELECT 'payment_intent' AS table_name, id, count(*) AS n FROM payment_intent GROUP BY id
  UNION ALL SELECT 'charge', id, count(*) FROM charge GROUP BY id
  UNION ALL SELECT 'balance_transaction', id, count(*) FROM balance_transaction GROUP BY id
  UNION ALL SELECT 'refund', id, count(*) FROM refund GROUP BY id
  UNION ALL SELECT 'dispute', id, count(*) FROM dispute GROUP BY id
),
versions AS (
  SELECT 'payment_intent' AS table_name, count(*) AS v FROM (SELECT DISTINCT id, synced_at FROM payment_intent)
  UNION ALL SELECT 'charge', count(*) FROM (SELECT DISTINCT id, synced_at FROM charge)
  UNION ALL SELECT 'balance_transaction', count(*) FROM (SELECT DISTINCT id, synced_at FROM balance_transaction)
  UNION ALL SELECT 'refund', count(*) FROM (SELECT DISTINCT id, synced_at FROM refund)
  UNION ALL SELECT 'dispute', count(*) FROM (SELECT DISTINCT id, synced_at FROM dispute)
),
distinct_rows AS (
  SELECT 'payment_intent' AS table_name, count(*) AS r FROM (SELECT DISTINCT * FROM payment_intent)
  UNION ALL SELECT 'charge', count(*) FROM (SELECT DISTINCT * FROM charge)
  UNION ALL SELECT 'balance_transaction', count(*) FROM (SELECT DISTINCT * FROM balance_transaction)
  UNION ALL SELECT 'refund', count(*) FROM (SELECT DISTINCT * FROM refund)
  UNION ALL SELECT 'dispute', count(*) FROM (SELECT DISTINCT * FROM dispute)
),
agg AS (
  SELECT table_name, CAST(sum(n) AS BIGINT) AS row_count, count(id) AS distinct_ids,
         count(*) FILTER (WHERE n >= 2 AND id IS NOT NULL) AS repeated_ids
  FROM per_id GROUP BY table_name
)
SELECT agg.table_name, agg.row_count, agg.distinct_ids, agg.repeated_ids,
       versions.v AS distinct_versions, agg.row_count - distinct_rows.r AS exact_copy_rows
FROM agg JOIN versions USING (table_name) JOIN distinct_rows USING (table_name)

-- Heaviest value of each join key column and its share of the column's non-null rows.
WITH v AS (
  SELECT 'payment_intent' AS table_name, 'customer' AS column_name, customer AS value FROM payment_intent
  UNION ALL SELECT 'charge', 'payment_intent_id', payment_intent_id FROM charge
  UNION ALL SELECT 'charge', 'customer', customer FROM charge
  UNION ALL SELECT 'balance_transaction', 'source', source FROM balance_transaction
  UNION ALL SELECT 'refund', 'charge_id', charge_id FROM refund
  UNION ALL SELECT 'dispute', 'charge_id', charge_id FROM dispute
),
counts AS (SELECT table_name, column_name, value, count(*) AS n FROM v GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) AS rn
  FROM counts WHERE value IS NOT NULL
),
totals AS (
  SELECT table_name, column_name,
         CAST(coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS nonnull_rows,
         CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS null_rows
  FROM counts GROUP BY ALL
)
SELECT t.table_name, t.column_name, t.nonnull_rows, t.null_rows,
       r.value AS top_value,
       coalesce(r.n, 0) AS top_rows,
       CAST(r.n AS DOUBLE) / nullif(t.nonnull_rows, 0) AS top_share
FROM totals t
LEFT JOIN ranked r ON r.table_name = t.table_name AND r.column_name = t.column_name AND r.rn = 1

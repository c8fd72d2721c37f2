-- Rows per replica table and lateness band of synced_at - created; all 20 combinations.
WITH rows_all AS (
  SELECT 'payment_intent' AS table_name, created, synced_at FROM payment_intent
  UNION ALL SELECT 'charge', created, synced_at FROM charge
  UNION ALL SELECT 'balance_transaction', created, synced_at FROM balance_transaction
  UNION ALL SELECT 'refund', created, synced_at FROM refund
  UNION ALL SELECT 'dispute', created, synced_at FROM dispute
),
banded AS (
  SELECT table_name,
         CASE
           WHEN synced_at - created < INTERVAL 1 HOUR THEN 'lt_1h'
           WHEN synced_at - created < INTERVAL 48 HOUR THEN '1h_2d'
           WHEN synced_at - created < INTERVAL 168 HOUR THEN '2d_7d'
           ELSE 'ge_7d'
         END AS band
  FROM rows_all
),
grid AS (
  SELECT t.table_name, b.band
  FROM (VALUES ('payment_intent'), ('charge'), ('balance_transaction'), ('refund'), ('dispute')) AS t(table_name)
  CROSS JOIN (VALUES ('lt_1h'), ('1h_2d'), ('2d_7d'), ('ge_7d')) AS b(band)
)
SELECT grid.table_name, grid.band, count(banded.band) AS row_count
FROM grid LEFT JOIN banded ON banded.table_name = grid.table_name AND banded.band = grid.band
GROUP BY grid.table_name, grid.band

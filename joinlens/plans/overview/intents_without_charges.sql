-- Intents since the start that no charge row points to, fields from the newest synced version.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn
    FROM payment_intent WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
  ) WHERE rn = 1
)
SELECT id AS payment_intent_id, created, amount, currency, status
FROM cur
WHERE NOT EXISTS (SELECT 1 FROM charge c WHERE c.payment_intent_id = cur.id)

-- The 100 intent ids with the most charge rows, ranked; ties broken by id.
WITH c AS (
  SELECT payment_intent_id, count(*) AS charge_count
  FROM charge WHERE payment_intent_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY charge_count DESC, payment_intent_id) AS INTEGER) AS rank,
       payment_intent_id, charge_count
FROM c
ORDER BY charge_count DESC, payment_intent_id
LIMIT 100

-- Windowed charge rows per payment intent id, NULL as one group.
SELECT payment_intent_id, count(*) AS charge_count
FROM charge
WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00'
GROUP BY payment_intent_id

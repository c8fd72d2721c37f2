WITH versions AS (
    SELECT DISTINCT id, synced_at, status, payment_intent_id FROM charge
)
SELECT
    c.id AS charge_id, c.synced_at AS charge_synced_at, c.status AS charge_status, c.payment_intent_id,
    i.synced_at AS intent_synced_at, i.status AS intent_status, i.amount AS intent_amount
FROM versions c
ASOF LEFT JOIN (SELECT DISTINCT id, synced_at, status, amount FROM payment_intent) i
    ON c.payment_intent_id = i.id AND c.synced_at >= i.synced_at

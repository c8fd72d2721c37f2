WITH p AS (SELECT *, created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AS fresh FROM payment_intent),
c AS (
    SELECT *, created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AS fresh,
        row_number() OVER (PARTITION BY payment_intent_id, created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
                           ORDER BY created DESC, id DESC, synced_at DESC) AS place
    FROM charge
),
charges AS (
    SELECT id, currency, amount, CASE
        WHEN NOT fresh THEN 'before_start'
        WHEN payment_intent_id IS NULL THEN 'no_intent_id'
        WHEN place > 1 THEN 'not_latest'
        WHEN payment_intent_id NOT IN (SELECT id FROM p WHERE fresh) THEN 'intent_missing'
        ELSE 'shown' END AS fate
    FROM c
),
after_charge AS (
    SELECT 'refund' AS table_name, charge_id, created, id, synced_at, currency, amount FROM refund
    UNION ALL
    SELECT 'dispute', charge_id, created, id, synced_at, currency, amount FROM dispute
),
placed AS (
    SELECT *, created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AS fresh,
        row_number() OVER (PARTITION BY table_name, charge_id, created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
                           ORDER BY created DESC, id DESC, synced_at DESC) AS place
    FROM after_charge
),
fates AS (
    SELECT 'payment_intent' AS table_name, CASE WHEN fresh THEN 'shown' ELSE 'before_start' END AS fate, currency, amount FROM p
    UNION ALL
    SELECT 'charge', fate, currency, amount FROM charges
    UNION ALL
    SELECT table_name, CASE
        WHEN NOT fresh THEN 'before_start'
        WHEN place > 1 THEN 'not_latest'
        WHEN charge_id IN (SELECT id FROM charges WHERE fate = 'shown') THEN 'shown'
        ELSE 'charge_not_shown' END, currency, amount
    FROM placed
    UNION ALL
    SELECT 'balance_transaction', CASE
        WHEN created < TIMESTAMPTZ '2024-09-01 00:00:00+00' THEN 'before_start'
        WHEN type IS NULL OR type = 'reserved_funds' THEN 'type_excluded'
        WHEN source IN (SELECT id FROM charges WHERE fate = 'shown') THEN 'shown'
        ELSE 'charge_not_shown' END, currency, amount
    FROM balance_transaction
)
SELECT table_name, fate, lower(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
    count(*) AS row_count, sum(amount)::BIGINT AS total_amount
FROM fates
GROUP BY ALL

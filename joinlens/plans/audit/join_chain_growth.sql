WITH intents AS (SELECT id FROM payment_intent WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'),
charges AS (SELECT id AS charge_id, payment_intent_id FROM charge WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'),
ledger AS (SELECT source FROM balance_transaction WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND type <> 'reserved_funds'),
refunds AS (SELECT charge_id AS refunded FROM refund WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'),
disputes AS (SELECT charge_id AS disputed FROM dispute WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00'),
s2 AS (SELECT id, charge_id FROM intents LEFT JOIN charges ON payment_intent_id = id),
s3 AS (SELECT id, charge_id FROM s2 LEFT JOIN ledger ON source = charge_id),
s4 AS (SELECT id, charge_id FROM s3 LEFT JOIN refunds ON refunded = charge_id),
s5 AS (SELECT id, charge_id FROM s4 LEFT JOIN disputes ON disputed = charge_id),
counted AS (
    SELECT 1 AS step, 'payment_intent' AS table_name, id, count(*) AS n FROM intents GROUP BY id
    UNION ALL SELECT 2, 'charge', id, count(*) FROM s2 GROUP BY id
    UNION ALL SELECT 3, 'balance_transaction', id, count(*) FROM s3 GROUP BY id
    UNION ALL SELECT 4, 'refund', id, count(*) FROM s4 GROUP BY id
    UNION ALL SELECT 5, 'dispute', id, count(*) FROM s5 GROUP BY id
)
SELECT step, table_name, sum(n)::BIGINT AS joined_rows, first(id ORDER BY n DESC, id) AS heaviest_intent_id, max(n) AS heaviest_rows
FROM counted GROUP BY step, table_name

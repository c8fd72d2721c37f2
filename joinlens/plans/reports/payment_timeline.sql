WITH pi AS (SELECT * FROM payment_intent QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
ch AS (SELECT * FROM charge QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
bt AS (SELECT * FROM balance_transaction QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
re AS (SELECT * FROM refund QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
du AS (SELECT * FROM dispute QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
events AS (
    SELECT id AS intent, 1 AS place, 'payment_intent' AS kind, id, created, status, amount, currency, 0 AS net FROM pi
    UNION ALL
    SELECT payment_intent_id, 2, 'charge', id, created, status, amount, currency, 0 FROM ch
    UNION ALL
    SELECT coalesce(ch.payment_intent_id, back.payment_intent_id), 3, 'balance_transaction',
        bt.id, bt.created, bt.status, bt.amount, bt.currency, bt.net
    FROM bt
    LEFT JOIN ch ON bt.source = ch.id
    LEFT JOIN re ON bt.source = re.id
    LEFT JOIN du ON bt.source = du.id
    LEFT JOIN ch AS back ON back.id = coalesce(re.charge_id, du.charge_id)
    UNION ALL
    SELECT ch.payment_intent_id, 4, 'refund', re.id, re.created, re.status, re.amount, re.currency, 0 FROM re JOIN ch ON ch.id = re.charge_id
    UNION ALL
    SELECT ch.payment_intent_id, 5, 'dispute', du.id, du.created, du.status, du.amount, du.currency, 0 FROM du JOIN ch ON ch.id = du.charge_id
)
SELECT intent AS payment_intent_id,
    row_number() OVER (PARTITION BY intent ORDER BY created, place, id) AS event_number,
    kind AS event_kind, id AS event_id, created AS event_time, status, amount,
    (sum(net) OVER (PARTITION BY intent, lower(regexp_replace(currency, '^\s+|\s+$', '', 'g')) ORDER BY created, place, id
                    ROWS UNBOUNDED PRECEDING))::BIGINT AS running_net
FROM events
WHERE intent IS NOT NULL

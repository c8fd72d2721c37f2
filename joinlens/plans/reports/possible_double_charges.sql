-- Pairs of succeeded current charges to one customer, same amount and currency, within ten minutes, different intents or none.
WITH s AS (
  SELECT id, customer, amount, payment_intent_id, created,
         lower(regexp_replace(currency, '^' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+|' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+$', '', 'g')) AS cur
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1) WHERE status = 'succeeded' AND customer IS NOT NULL
)
SELECT a.id AS first_charge_id, b.id AS second_charge_id, a.customer, a.amount,
       CAST(floor(abs(epoch_us(a.created) - epoch_us(b.created)) / 1000000) AS BIGINT) AS seconds_apart
FROM s a JOIN s b
  ON a.customer = b.customer AND a.amount = b.amount AND a.cur = b.cur AND a.id < b.id
 AND abs(epoch_us(a.created) - epoch_us(b.created)) <= 600000000
 AND (a.payment_intent_id <> b.payment_intent_id OR a.payment_intent_id IS NULL OR b.payment_intent_id IS NULL)

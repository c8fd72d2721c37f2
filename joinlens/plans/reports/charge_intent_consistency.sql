-- Current charges disagreeing with their current intent on amount, currency or customer.
WITH pairs AS (
  SELECT c.id AS charge_id, c.payment_intent_id,
         c.amount <> i.amount AS amount_differs,
         lower(regexp_replace(c.currency, '^' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+|' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+$', '', 'g'))
           <> lower(regexp_replace(i.currency, '^' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+|' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+$', '', 'g')) AS currency_differs,
         c.customer IS DISTINCT FROM i.customer AS customer_differs
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1) c JOIN (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM payment_intent) WHERE rn = 1) i ON c.payment_intent_id = i.id
)
SELECT * FROM pairs WHERE amount_differs OR currency_differs OR customer_differs

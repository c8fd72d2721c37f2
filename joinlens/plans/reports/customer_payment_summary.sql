-- Current intents per customer and normalised currency.
SELECT customer,
       lower(regexp_replace(currency, '^' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+|' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+$', '', 'g')) AS currency,
       count(*) AS intents,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded_intents,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS BIGINT) AS succeeded_amount,
       min(created) AS first_created, max(created) AS last_created
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM payment_intent) WHERE rn = 1)
WHERE customer IS NOT NULL
GROUP BY ALL

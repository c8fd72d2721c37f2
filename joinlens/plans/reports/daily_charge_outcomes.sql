-- Current charges per UTC day and normalised currency, by outcome.
SELECT CAST(created AT TIME ZONE 'UTC' AS DATE) AS day,
       lower(regexp_replace(currency, '^' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+|' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+$', '', 'g')) AS currency,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS BIGINT) AS succeeded_amount
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1)
GROUP BY ALL

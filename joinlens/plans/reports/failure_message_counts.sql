-- Failed current charges per failure code and normalised message.
SELECT failure_code,
       lower(regexp_replace(regexp_replace(failure_message, '^' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+|' || '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\p{Z}]' || '+', ' ', 'g')) AS message,
       count(DISTINCT id) AS charge_count,
       CAST(sum(amount) AS BIGINT) AS amount_total
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1)
WHERE status = 'failed'
GROUP BY ALL

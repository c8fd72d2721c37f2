-- Current ledger rows per UTC day, currency and reporting category.
SELECT CAST(created AT TIME ZONE 'UTC' AS DATE) AS day, currency, reporting_category,
       count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount, CAST(sum(fee) AS BIGINT) AS fee,
       CAST(sum(net) AS BIGINT) AS net
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM balance_transaction) WHERE rn = 1)
GROUP BY ALL

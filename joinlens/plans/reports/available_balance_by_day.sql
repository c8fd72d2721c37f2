-- Net becoming available per currency and UTC day, with the running total.
WITH daily AS (
  SELECT currency, CAST(available_on AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(net) AS BIGINT) AS net_available
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM balance_transaction) WHERE rn = 1) GROUP BY ALL
)
SELECT currency, day, net_available,
       CAST(sum(net_available) OVER (PARTITION BY currency ORDER BY day) AS BIGINT) AS cumulative_net
FROM daily

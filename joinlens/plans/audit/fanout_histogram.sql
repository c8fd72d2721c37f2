-- Number of intent keys with 0, 1, 2, ... windowed charges, and the charge rows they hold.
WITH c AS (
  SELECT payment_intent_id AS k, count(*) AS n
  FROM charge WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00' AND payment_intent_id IS NOT NULL GROUP BY 1
),
p AS (SELECT DISTINCT id AS k FROM payment_intent WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00' AND id IS NOT NULL),
keys AS (SELECT coalesce(c.n, 0) AS n FROM c FULL OUTER JOIN p ON c.k = p.k)
SELECT CAST(n AS BIGINT) AS charges_per_key, count(*) AS keys, CAST(n * count(*) AS BIGINT) AS charge_rows
FROM keys GROUP BY n

-- Cardinality and true join sizes of windowed charges (by intent id) against windowed intents (by id).
WITH l AS (SELECT payment_intent_id AS k FROM charge WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00'),
r AS (SELECT id AS k FROM payment_intent WHERE created >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND created < TIMESTAMPTZ '2025-05-01 00:00:00+00'),
lc AS (SELECT k, count(*) AS n FROM l WHERE k IS NOT NULL GROUP BY k),
rc AS (SELECT k, count(*) AS n FROM r WHERE k IS NOT NULL GROUP BY k),
matched AS (SELECT lc.n AS ln, rc.n AS rn FROM lc JOIN rc ON lc.k = rc.k),
s AS (
  SELECT count(*) AS matched_keys,
         max(ln) AS max_left_per_key,
         max(rn) AS max_right_per_key,
         CAST(coalesce(sum(ln * rn), 0) AS BIGINT) AS inner_join_size,
         CAST(coalesce(sum(ln), 0) AS BIGINT) AS left_matched_rows,
         CAST(coalesce(sum(rn), 0) AS BIGINT) AS right_matched_rows
  FROM matched
)
SELECT CASE
         WHEN matched_keys = 0 THEN 'none'
         WHEN max_left_per_key = 1 AND max_right_per_key = 1 THEN '1:1'
         WHEN max_left_per_key > 1 AND max_right_per_key = 1 THEN 'N:1'
         WHEN max_left_per_key = 1 AND max_right_per_key > 1 THEN '1:N'
         ELSE 'N:M'
       END AS cardinality,
       matched_keys,
       max_left_per_key,
       max_right_per_key,
       (SELECT count(*) FROM l WHERE k IS NULL) AS left_null_rows,
       (SELECT count(*) FROM r WHERE k IS NULL) AS right_null_rows,
       inner_join_size,
       inner_join_size + (SELECT count(*) FROM l) - left_matched_rows AS left_join_size,
       inner_join_size + (SELECT count(*) FROM r) - right_matched_rows AS right_join_size,
       inner_join_size + (SELECT count(*) FROM l) - left_matched_rows
         + (SELECT count(*) FROM r) - right_matched_rows AS full_join_size
FROM s

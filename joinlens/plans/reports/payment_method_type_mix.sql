-- Current intents and succeeded intents per allowed payment method, from the JSON list.
WITH i AS (
  SELECT id, status,
         CASE WHEN json_valid(payment_method_types) AND json_type(payment_method_types) = 'ARRAY'
              THEN list_distinct(list_filter(CAST(json_extract_string(payment_method_types, '$[*]') AS VARCHAR[]), lambda x: x IS NOT NULL))
         END AS methods
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM payment_intent) WHERE rn = 1)
),
m AS (
  SELECT id, status, unnest(methods) AS method FROM i WHERE len(methods) > 0
  UNION ALL
  SELECT id, status, NULL FROM i WHERE methods IS NULL OR len(methods) = 0
)
SELECT method, count(DISTINCT id) AS intents, count(DISTINCT id) FILTER (WHERE status = 'succeeded') AS succeeded_intents
FROM m GROUP BY method

WITH used AS (
    SELECT payment_intent_id AS missing_key, 1 AS charge, 0 AS till FROM charge
    UNION ALL
    SELECT payment_intent_id, 0, 1 FROM till_charge
), missing AS (
    SELECT missing_key, sum(charge)::BIGINT AS charge_rows, sum(till)::BIGINT AS till_rows
    FROM used
    WHERE missing_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_intent WHERE id = missing_key)
    GROUP BY missing_key
), near AS (
    SELECT missing_key, id, levenshtein(missing_key, id) AS distance
    FROM missing, (SELECT DISTINCT id FROM payment_intent)
    WHERE levenshtein(missing_key, id) <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY missing_key)
)
SELECT missing_key, id AS suggested_id, distance::INT AS distance, charge_rows, till_rows
FROM missing LEFT JOIN near USING (missing_key)

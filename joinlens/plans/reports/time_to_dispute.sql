WITH c AS (SELECT id, created, status FROM charge QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
r AS (SELECT id, charge_id, created, status FROM refund QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
d AS (SELECT id, charge_id, created FROM dispute QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1),
happened AS (
    SELECT 'refund' AS event, charge_id, min(created) AS at FROM r WHERE status = 'succeeded' GROUP BY charge_id
    UNION ALL
    SELECT 'dispute', charge_id, min(created) FROM d GROUP BY charge_id
), observed AS (
    SELECT max(created) AS last FROM (SELECT created FROM c UNION ALL SELECT created FROM r UNION ALL SELECT created FROM d)
), ends AS (
    SELECT e.event, h.at IS NOT NULL AS hit, greatest(floor((epoch_us(coalesce(h.at, last)) - epoch_us(c.created)) / 86400000000), 0)::INT AS day
    FROM c CROSS JOIN (VALUES ('refund'), ('dispute')) e(event) CROSS JOIN observed
    LEFT JOIN happened h ON h.event = e.event AND h.charge_id = c.id
    WHERE c.status = 'succeeded'
), days AS (
    SELECT a.event, a.day, a.events, (SELECT count(*) FROM ends b WHERE b.event = a.event AND b.day >= a.day) AS at_risk
    FROM (SELECT event, day, count(*) AS events FROM ends WHERE hit GROUP BY event, day) a
)
SELECT event, day, at_risk, events, 1 - product(1 - events / at_risk) OVER (PARTITION BY event ORDER BY day) AS share
FROM days

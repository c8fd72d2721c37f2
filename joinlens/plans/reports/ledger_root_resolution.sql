-- Every current ledger row traced to its root charge and payment intent.
WITH l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM balance_transaction) WHERE rn = 1),
r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM refund) WHERE rn = 1),
d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM dispute) WHERE rn = 1),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM charge) WHERE rn = 1),
rooted AS (
  SELECT l.id AS balance_transaction_id, l.source, l.type,
         CASE
           WHEN starts_with(l.source, 'ch_') THEN l.source
           WHEN starts_with(l.source, 're_') THEN r.charge_id
           WHEN starts_with(l.source, 'du_') THEN d.charge_id
         END AS root_charge_id
  FROM l
  LEFT JOIN r ON starts_with(l.source, 're_') AND l.source = r.id
  LEFT JOIN d ON starts_with(l.source, 'du_') AND l.source = d.id
)
SELECT rooted.*, c.payment_intent_id AS root_payment_intent_id
FROM rooted LEFT JOIN c ON rooted.root_charge_id = c.id

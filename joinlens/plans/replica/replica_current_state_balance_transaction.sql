-- Current state of the balance_transaction replica: the most recently synced version of each id.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM balance_transaction)
WHERE rn = 1

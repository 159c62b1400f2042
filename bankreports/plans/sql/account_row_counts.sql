SELECT account_id, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM bank_txn WHERE account_id IS NOT NULL GROUP BY account_id

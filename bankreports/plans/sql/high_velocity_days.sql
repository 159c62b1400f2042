-- Account-days with at least 20 distinct transaction ids.
WITH p AS (
  SELECT DISTINCT account_id, transaction_date, transaction_id, amount FROM bank_txn
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT account_id, transaction_date, count(DISTINCT transaction_id) AS n_txn,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM p GROUP BY account_id, transaction_date
HAVING count(DISTINCT transaction_id) >= 20

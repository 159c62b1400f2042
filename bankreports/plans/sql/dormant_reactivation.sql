-- Account dates following a gap of at least 180 days without transactions.
WITH d AS (
  SELECT DISTINCT account_id, transaction_date FROM bank_txn
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
), g AS (
  SELECT account_id, lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date) AS previous_date,
         transaction_date AS reactivation_date
  FROM d
)
SELECT account_id, previous_date, reactivation_date,
       CAST(reactivation_date - previous_date AS INTEGER) AS gap_days
FROM g WHERE reactivation_date - previous_date >= 180

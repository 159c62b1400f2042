WITH d AS (
  SELECT DISTINCT transaction_date, account_id FROM bank_txn
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
), days AS (
  SELECT transaction_date, count(*) AS n_rows FROM bank_txn
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY transaction_date
)
SELECT days.transaction_date, days.n_rows,
  (SELECT count(DISTINCT account_id) FROM d WHERE d.transaction_date = days.transaction_date) AS n_accounts,
  (SELECT count(DISTINCT account_id) FROM d
    WHERE d.transaction_date BETWEEN days.transaction_date - INTERVAL 29 DAY AND days.transaction_date) AS n_accounts_30d
FROM days

SELECT a.branch_id, t.transaction_date, count(*) AS n_rows, CAST(sum(t.amount) AS DECIMAL(38,2)) AS amount
FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
WHERE a.branch_id IS NOT NULL AND t.transaction_date IS NOT NULL
  AND t.loaded_at < CAST(t.transaction_date + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY a.branch_id, t.transaction_date

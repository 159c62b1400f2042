-- Activity at branches whose details rows are all not active.
WITH i AS (
  SELECT branch_id FROM branch_ops GROUP BY branch_id
  HAVING count(*) FILTER (WHERE is_active = 'Y') = 0
)
SELECT a.branch_id, count(*) AS n_rows, CAST(sum(t.amount) AS DECIMAL(38,2)) AS amount,
       min(t.transaction_date) AS first_date, max(t.transaction_date) AS last_date
FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
JOIN i ON a.branch_id = i.branch_id
GROUP BY a.branch_id

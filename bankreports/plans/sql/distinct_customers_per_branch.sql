SELECT a.branch_id, count(*) AS n_rows, count(DISTINCT a.customer_id) AS n_customers
FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
WHERE a.branch_id IS NOT NULL AND a.customer_id IS NOT NULL
GROUP BY a.branch_id

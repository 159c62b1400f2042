-- Joined-row count and gross amount per branch and day.
SELECT b.branch_id, t.transaction_date, count(*) AS n_rows, CAST(sum(t.amount) AS DECIMAL(38,2)) AS amount
FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_branch b ON a.branch_id = b.branch_id
WHERE t.transaction_date IS NOT NULL
GROUP BY b.branch_id, t.transaction_date

-- Per customer and month: extract rows, distinct accounts and gross amount.
SELECT c.customer_id, strftime(t.transaction_date, '%Y-%m') AS month, count(*) AS n_rows,
       count(DISTINCT t.account_id) AS n_accounts, CAST(sum(t.amount) AS DECIMAL(38,2)) AS amount
FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_customer c ON a.customer_id = c.customer_id
WHERE t.transaction_date IS NOT NULL
GROUP BY c.customer_id, strftime(t.transaction_date, '%Y-%m')

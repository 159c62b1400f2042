-- Control totals of the AML extract per calendar month.
SELECT strftime(t.transaction_date, '%Y-%m') AS month, count(*) AS n_rows, count(DISTINCT c.customer_id) AS n_customers,
       count(DISTINCT t.transaction_id) AS n_transactions, CAST(sum(t.amount) AS DECIMAL(38,2)) AS amount
FROM bank_txn t
JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_customer c ON a.customer_id = c.customer_id
GROUP BY 1

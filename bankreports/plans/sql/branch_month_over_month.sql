-- Monthly gross amount per branch with the previous calendar month's amount.
WITH m AS (
  SELECT a.branch_id, strftime(t.transaction_date, '%Y-%m') AS month,
         CAST(sum(t.amount) AS DECIMAL(38,2)) AS amount
  FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
  WHERE a.branch_id IS NOT NULL AND t.transaction_date IS NOT NULL
  GROUP BY a.branch_id, strftime(t.transaction_date, '%Y-%m')
)
SELECT m.branch_id, m.month, m.amount, p.amount AS prev_amount,
       CAST(m.amount - p.amount AS DECIMAL(38,2)) AS change
FROM m LEFT JOIN m p ON p.branch_id = m.branch_id
 AND strptime(p.month || '-01', '%Y-%m-%d') = strptime(m.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH

-- Ten customers with the largest gross amount per branch, ties included.
WITH s AS (
  SELECT a.branch_id, c.customer_id, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_amount
  FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
  JOIN bank_customer c ON a.customer_id = c.customer_id
  WHERE a.branch_id IS NOT NULL
  GROUP BY a.branch_id, c.customer_id
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY branch_id ORDER BY total_amount DESC) AS INTEGER) AS rank
  FROM s WHERE total_amount IS NOT NULL
)
SELECT branch_id, customer_id, total_amount, rank FROM r WHERE rank <= 10

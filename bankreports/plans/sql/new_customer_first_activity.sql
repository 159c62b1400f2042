-- Days from creation to first transaction for customers created on or after 2021-01-01.
WITH c AS (
  SELECT customer_id, min(created_date) AS created FROM bank_customer GROUP BY customer_id
), f AS (
  SELECT a.customer_id, min(t.transaction_date) AS first_date
  FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
  GROUP BY a.customer_id
)
SELECT c.customer_id, c.created, f.first_date, CAST(f.first_date - c.created AS INTEGER) AS days_to_first
FROM c LEFT JOIN f ON c.customer_id = f.customer_id
WHERE c.created >= DATE '2021-01-01'

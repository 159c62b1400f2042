WITH acc AS (
  SELECT account_id, bool_or(customer_id IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)) AS has_ref
  FROM bank_account WHERE account_id IS NOT NULL GROUP BY account_id
), cls AS (
  SELECT t.amount, CASE WHEN acc.account_id IS NULL THEN 'no_account'
                        WHEN NOT coalesce(acc.has_ref, false) THEN 'no_customer' ELSE 'ok' END AS cls
  FROM bank_txn t LEFT JOIN acc ON t.account_id = acc.account_id
), b AS (
  SELECT 'source' AS bucket, count(*) AS n_rows, coalesce(sum(amount), 0) AS amount FROM cls
  UNION ALL SELECT 'no_account', count(*), coalesce(sum(amount), 0) FROM cls WHERE cls = 'no_account'
  UNION ALL SELECT 'no_customer', count(*), coalesce(sum(amount), 0) FROM cls WHERE cls = 'no_customer'
  UNION ALL SELECT 'report', count(*), coalesce(sum(AMOUNT), 0) FROM (
SELECT c.customer_id AS CUSTOMER_ID, c.name AS NAME, t.account_id AS ACCOUNT_ID,
       t.transaction_id AS TRANSACTION_ID, t.amount AS AMOUNT,
       t.transaction_type AS TRANSACTION_TYPE, t.transaction_date AS TRANSACTION_DATE
FROM bank_txn t
JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_customer c ON a.customer_id = c.customer_id
)
)
SELECT bucket, n_rows, CAST(amount AS DECIMAL(38,2)) AS amount FROM b
UNION ALL
SELECT 'unexplained',
  sum(CASE WHEN bucket = 'source' THEN n_rows ELSE -n_rows END),
  CAST(sum(CASE WHEN bucket = 'source' THEN amount ELSE -amount END) AS DECIMAL(38,2))
FROM b

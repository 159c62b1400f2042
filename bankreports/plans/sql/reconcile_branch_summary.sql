WITH acc AS (
  SELECT account_id, bool_or(branch_id IN (SELECT branch_id FROM bank_branch WHERE branch_id IS NOT NULL)) AS has_ref
  FROM bank_account WHERE account_id IS NOT NULL GROUP BY account_id
), cls AS (
  SELECT t.amount, CASE WHEN acc.account_id IS NULL THEN 'no_account'
                        WHEN NOT coalesce(acc.has_ref, false) THEN 'no_branch' ELSE 'ok' END AS cls
  FROM bank_txn t LEFT JOIN acc ON t.account_id = acc.account_id
), b AS (
  SELECT 'source' AS bucket, count(*) AS n_rows, coalesce(sum(amount), 0) AS amount FROM cls
  UNION ALL SELECT 'no_account', count(*), coalesce(sum(amount), 0) FROM cls WHERE cls = 'no_account'
  UNION ALL SELECT 'no_branch', count(*), coalesce(sum(amount), 0) FROM cls WHERE cls = 'no_branch'
  UNION ALL SELECT 'report', coalesce(sum(TOTAL_TRANSACTIONS), 0), coalesce(sum(TOTAL_AMOUNT), 0) FROM (
SELECT b.branch_id AS BRANCH_ID, b.branch_name AS BRANCH_NAME,
       count(*) AS TOTAL_TRANSACTIONS, CAST(sum(t.amount) AS DECIMAL(25,2)) AS TOTAL_AMOUNT
FROM bank_txn t
JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_branch b ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name
)
)
SELECT bucket, n_rows, CAST(amount AS DECIMAL(38,2)) AS amount FROM b
UNION ALL
SELECT 'unexplained',
  sum(CASE WHEN bucket = 'source' THEN n_rows ELSE -n_rows END),
  CAST(sum(CASE WHEN bucket = 'source' THEN amount ELSE -amount END) AS DECIMAL(38,2))
FROM b

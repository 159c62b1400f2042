WITH x AS (SELECT BRANCH_ID, BRANCH_NAME, TOTAL_TRANSACTIONS, TOTAL_AMOUNT, count(*) AS n FROM (
SELECT s.*,
       CASE WHEN d.is_active = 'Y' THEN d.region END AS REGION,
       CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS LAST_AUDIT_DATE
FROM (
SELECT b.branch_id AS BRANCH_ID, b.branch_name AS BRANCH_NAME,
       count(*) AS TOTAL_TRANSACTIONS, CAST(sum(t.amount) AS DECIMAL(25,2)) AS TOTAL_AMOUNT
FROM bank_txn t
JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_branch b ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name
) s
LEFT JOIN branch_ops d ON s.BRANCH_ID = d.branch_id
) GROUP BY ALL),
y AS (SELECT BRANCH_ID, BRANCH_NAME, TOTAL_TRANSACTIONS, TOTAL_AMOUNT, count(*) AS n FROM (
SELECT b.branch_id AS BRANCH_ID, b.branch_name AS BRANCH_NAME,
       count(*) AS TOTAL_TRANSACTIONS, CAST(sum(t.amount) AS DECIMAL(25,2)) AS TOTAL_AMOUNT
FROM bank_txn t
JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_branch b ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name
) GROUP BY ALL),
d AS (
  SELECT CASE WHEN coalesce(x.n, 0) > coalesce(y.n, 0) THEN 'extra' ELSE 'missing' END AS side,
         CASE WHEN x.n IS NULL THEN y.BRANCH_ID ELSE x.BRANCH_ID END AS BRANCH_ID, CASE WHEN x.n IS NULL THEN y.BRANCH_NAME ELSE x.BRANCH_NAME END AS BRANCH_NAME, CASE WHEN x.n IS NULL THEN y.TOTAL_TRANSACTIONS ELSE x.TOTAL_TRANSACTIONS END AS TOTAL_TRANSACTIONS, CASE WHEN x.n IS NULL THEN y.TOTAL_AMOUNT ELSE x.TOTAL_AMOUNT END AS TOTAL_AMOUNT, abs(coalesce(x.n, 0) - coalesce(y.n, 0)) AS k
  FROM x FULL OUTER JOIN y ON x.BRANCH_ID IS NOT DISTINCT FROM y.BRANCH_ID AND x.BRANCH_NAME IS NOT DISTINCT FROM y.BRANCH_NAME AND x.TOTAL_TRANSACTIONS IS NOT DISTINCT FROM y.TOTAL_TRANSACTIONS AND x.TOTAL_AMOUNT IS NOT DISTINCT FROM y.TOTAL_AMOUNT
  WHERE coalesce(x.n, 0) <> coalesce(y.n, 0)
)
SELECT side, BRANCH_ID, BRANCH_NAME, TOTAL_TRANSACTIONS, TOTAL_AMOUNT FROM d, range(d.k) r(i)

-- Enriched branch summary rolled up to the trimmed, upper-cased region.
WITH summary AS (
  SELECT b.branch_id AS BRANCH_ID, b.branch_name AS BRANCH_NAME, count(*) AS TOTAL_TRANSACTIONS,
         CAST(sum(t.amount) AS DECIMAL(25,2)) AS TOTAL_AMOUNT
  FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
  JOIN bank_branch b ON a.branch_id = b.branch_id
  GROUP BY b.branch_id, b.branch_name
),
enriched AS (
  SELECT s.*, CASE WHEN d.is_active = 'Y' THEN d.region END AS REGION,
         CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS LAST_AUDIT_DATE
  FROM summary s LEFT JOIN branch_ops d ON s.BRANCH_ID = d.branch_id
)
SELECT upper(trim(REGION, ' ' || chr(9))) AS region_key, count(DISTINCT BRANCH_ID) AS n_branches,
       CAST(sum(TOTAL_TRANSACTIONS) AS BIGINT) AS total_transactions,
       CAST(sum(TOTAL_AMOUNT) AS DECIMAL(38,2)) AS total_amount
FROM enriched GROUP BY upper(trim(REGION, ' ' || chr(9)))

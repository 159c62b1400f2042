-- Active branches ranked by gross amount within their region, with their share.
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
),
r AS (SELECT DISTINCT * FROM enriched WHERE REGION IS NOT NULL AND TOTAL_AMOUNT IS NOT NULL)
SELECT REGION, BRANCH_ID, BRANCH_NAME, TOTAL_AMOUNT,
       CAST(rank() OVER (PARTITION BY REGION ORDER BY TOTAL_AMOUNT DESC) AS INTEGER) AS rank,
       CASE WHEN sum(TOTAL_AMOUNT) OVER (PARTITION BY REGION) <> 0
            THEN CAST(TOTAL_AMOUNT AS DOUBLE) / CAST(sum(TOTAL_AMOUNT) OVER (PARTITION BY REGION) AS DOUBLE) END AS share
FROM r

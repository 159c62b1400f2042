-- Monthly totals per branch at each month's close and now, with the versions picked anew for every close.
WITH closes AS (
  SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS month FROM bank_txn WHERE transaction_date IS NOT NULL
), moments AS (
  SELECT month, (month + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP AS moment, true AS reported FROM closes
  UNION ALL SELECT month, TIMESTAMP '9999-01-01', false FROM closes
), changed AS (
  -- Only months that some version of the transaction names can hold it.
  SELECT DISTINCT transaction_id, date_trunc('month', transaction_date)::DATE AS month FROM bank_txn WHERE transaction_date IS NOT NULL
), versions AS (
  SELECT m.month, m.reported, t.* FROM changed c JOIN moments m USING (month)
  JOIN bank_txn t ON t.transaction_id = c.transaction_id AND t.loaded_at < m.moment
  QUALIFY row_number() OVER (
    PARTITION BY m.month, m.reported, t.transaction_id
    ORDER BY t.loaded_at DESC, t.amount DESC NULLS LAST, t.transaction_type DESC NULLS LAST,
             t.transaction_date DESC NULLS LAST, t.description DESC NULLS LAST, t.account_id DESC NULLS LAST) = 1
), branches AS (
  SELECT DISTINCT account_id, branch_id FROM bank_account WHERE branch_id IS NOT NULL
), rows AS (
  SELECT b.branch_id, v.month, v.reported, v.amount FROM versions v JOIN branches b USING (account_id)
  WHERE date_trunc('month', v.transaction_date)::DATE = v.month
)
SELECT branch_id, strftime(month, '%Y-%m') AS month,
       count(*) FILTER (reported) AS reported_transactions,
       CAST(coalesce(sum(amount) FILTER (reported), 0) AS DECIMAL(38,2)) AS reported_amount,
       count(*) FILTER (NOT reported) AS current_transactions,
       CAST(coalesce(sum(amount) FILTER (NOT reported), 0) AS DECIMAL(38,2)) AS current_amount,
       CAST(coalesce(sum(amount) FILTER (NOT reported), 0) - coalesce(sum(amount) FILTER (reported), 0) AS DECIMAL(38,2)) AS restated_amount
FROM rows GROUP BY branch_id, month

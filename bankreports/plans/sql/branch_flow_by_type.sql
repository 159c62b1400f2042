-- Deposits, withdrawals, other rows and net flow per account branch.
WITH j AS (
  SELECT a.branch_id, upper(trim(t.transaction_type)) AS t, t.amount
  FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
), s AS (
  SELECT branch_id,
         count(*) FILTER (WHERE t = 'DEPOSIT') AS n_deposits,
         CAST(coalesce(sum(amount) FILTER (WHERE t = 'DEPOSIT'), 0) AS DECIMAL(38,2)) AS deposit_amount,
         count(*) FILTER (WHERE t = 'WITHDRAWAL') AS n_withdrawals,
         CAST(coalesce(sum(amount) FILTER (WHERE t = 'WITHDRAWAL'), 0) AS DECIMAL(38,2)) AS withdrawal_amount,
         count(*) FILTER (WHERE t IS NULL OR t NOT IN ('DEPOSIT', 'WITHDRAWAL')) AS n_other
  FROM j GROUP BY branch_id
)
SELECT *, CAST(deposit_amount - withdrawal_amount AS DECIMAL(38,2)) AS net_flow FROM s

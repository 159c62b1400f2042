-- Deposit, withdrawal and other amounts per month.
WITH t AS (
  SELECT strftime(transaction_date, '%Y-%m') AS month, upper(trim(transaction_type)) AS t, amount
  FROM bank_txn WHERE transaction_date IS NOT NULL
)
SELECT month, count(*) AS n_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE t = 'DEPOSIT'), 0) AS DECIMAL(38,2)) AS deposit_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE t = 'WITHDRAWAL'), 0) AS DECIMAL(38,2)) AS withdrawal_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE t IS NULL OR t NOT IN ('DEPOSIT', 'WITHDRAWAL')), 0) AS DECIMAL(38,2)) AS other_amount
FROM t GROUP BY month

-- Average daily and closing balance per branch and month, from one balance for each branch and day.
WITH current AS (
  SELECT * FROM bank_txn
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
             transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) = 1
), accounts AS (
  SELECT account_id, balance, branch_id FROM bank_account
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY balance DESC NULLS LAST, branch_id DESC NULLS LAST) = 1
), flows AS (
  SELECT a.branch_id, t.transaction_date AS day,
         sum(CASE upper(trim(t.transaction_type)) WHEN 'DEPOSIT' THEN t.amount WHEN 'WITHDRAWAL' THEN -t.amount ELSE 0 END) AS flow
  FROM current t JOIN accounts a USING (account_id)
  WHERE a.balance IS NOT NULL AND a.branch_id IS NOT NULL AND t.amount IS NOT NULL AND t.transaction_date <= DATE '2024-12-31'
  GROUP BY ALL
), branches AS (
  SELECT branch_id, count(*) AS n_accounts, sum(balance) AS balance FROM accounts
  WHERE balance IS NOT NULL AND branch_id IS NOT NULL GROUP BY branch_id
), days AS (
  SELECT b.branch_id, b.n_accounts, d.day::DATE AS day,
         b.balance - coalesce(sum(f.flow) OVER (PARTITION BY b.branch_id ORDER BY d.day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS balance
  FROM branches b
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS day) d
  LEFT JOIN flows f ON f.branch_id = b.branch_id AND f.day = d.day::DATE
)
SELECT branch_id, strftime(day, '%Y-%m') AS month, any_value(n_accounts) AS n_accounts,
       CAST(sum(balance) AS DOUBLE) / count(*) AS average_balance, CAST(arg_max(balance, day) AS DECIMAL(38,2)) AS end_balance
FROM days GROUP BY branch_id, strftime(day, '%Y-%m')

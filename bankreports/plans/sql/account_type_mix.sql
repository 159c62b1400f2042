-- Accounts per branch and normalised type, with their share of the branch.
WITH a AS (
  SELECT DISTINCT account_id, branch_id, upper(trim(account_type)) AS account_type FROM bank_account
), t AS (
  SELECT branch_id, account_type, count(DISTINCT account_id) AS n_accounts FROM a GROUP BY branch_id, account_type
), b AS (
  SELECT branch_id, count(DISTINCT account_id) AS n FROM a GROUP BY branch_id
)
SELECT t.branch_id, t.account_type, t.n_accounts, CAST(t.n_accounts AS DOUBLE) / b.n AS share
FROM t JOIN b ON t.branch_id IS NOT DISTINCT FROM b.branch_id

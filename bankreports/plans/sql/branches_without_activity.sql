-- Branches with no transaction through any of their accounts.
SELECT DISTINCT branch_id, branch_name FROM bank_branch b
WHERE NOT EXISTS (
  SELECT 1 FROM bank_account a JOIN bank_txn t ON t.account_id = a.account_id
  WHERE a.branch_id = b.branch_id
)

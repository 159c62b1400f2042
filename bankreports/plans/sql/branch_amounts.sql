SELECT a.branch_id, t.amount
FROM bank_txn t JOIN bank_account a ON t.account_id = a.account_id
WHERE t.amount IS NOT NULL AND a.branch_id IS NOT NULL

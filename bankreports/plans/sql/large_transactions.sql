-- Transactions of at least 10000.00 with every account row of their account, or once with NULLs.
SELECT t.transaction_id, t.account_id, a.customer_id, a.branch_id, t.transaction_type, t.amount, t.transaction_date
FROM bank_txn t
LEFT JOIN bank_account a ON t.account_id = a.account_id
WHERE t.amount >= 10000.00

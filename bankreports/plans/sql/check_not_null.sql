SELECT 'not_null' AS rule, 'bank_customer' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM bank_customer
UNION ALL SELECT 'not_null', 'bank_branch', 'branch_name', count(*) FILTER (WHERE branch_name IS NULL) FROM bank_branch
UNION ALL SELECT 'not_null', 'bank_txn', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM bank_txn
UNION ALL SELECT 'not_null', 'bank_txn', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM bank_txn
UNION ALL SELECT 'not_null', 'branch_ops', 'region', count(*) FILTER (WHERE region IS NULL) FROM branch_ops

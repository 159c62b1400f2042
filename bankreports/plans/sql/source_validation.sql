WITH nn AS (
  SELECT 'bank_customer' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM bank_customer
  UNION ALL SELECT 'bank_branch', 'not_null', 'branch_name', count(*) FILTER (WHERE branch_name IS NULL) FROM bank_branch
  UNION ALL SELECT 'bank_txn', 'not_null', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM bank_txn
  UNION ALL SELECT 'bank_txn', 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM bank_txn
  UNION ALL SELECT 'branch_ops', 'not_null', 'region', count(*) FILTER (WHERE region IS NULL) FROM branch_ops
),
dk AS (
  SELECT 'bank_customer' AS table_name, 'duplicate_key' AS rule, 'customer_id' AS column_name,
         coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations
  FROM (SELECT count(*) AS n FROM bank_customer GROUP BY customer_id)
  UNION ALL SELECT 'bank_account', 'duplicate_key', 'account_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM bank_account GROUP BY account_id)
  UNION ALL SELECT 'bank_txn', 'duplicate_key', 'transaction_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM bank_txn GROUP BY transaction_id)
  UNION ALL SELECT 'bank_branch', 'duplicate_key', 'branch_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM bank_branch GROUP BY branch_id)
  UNION ALL SELECT 'branch_ops', 'duplicate_key', 'branch_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM branch_ops GROUP BY branch_id)
),
ml AS (
  SELECT 'branch_ops' AS table_name, 'max_length' AS rule, 'region' AS column_name, count(*) FILTER (WHERE length(region) > 50) AS violations FROM branch_ops
  UNION ALL SELECT 'branch_ops', 'max_length', 'manager_name', count(*) FILTER (WHERE length(manager_name) > 100) FROM branch_ops
  UNION ALL SELECT 'branch_ops', 'max_length', 'is_active', count(*) FILTER (WHERE length(is_active) > 1) FROM branch_ops
),
refs AS (
  SELECT 'bank_account' AS table_name, 'orphan' AS rule, 'customer_id' AS column_name,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)) AS violations FROM bank_account
  UNION ALL SELECT 'bank_account', 'missing_reference', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM bank_account
  UNION ALL SELECT 'bank_account', 'orphan', 'branch_id',
         count(*) FILTER (WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM bank_branch WHERE branch_id IS NOT NULL)) FROM bank_account
  UNION ALL SELECT 'bank_account', 'missing_reference', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM bank_account
  UNION ALL SELECT 'bank_txn', 'orphan', 'account_id',
         count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL)) FROM bank_txn
  UNION ALL SELECT 'bank_txn', 'missing_reference', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM bank_txn
  UNION ALL SELECT 'branch_ops', 'orphan', 'branch_id',
         count(*) FILTER (WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM bank_branch WHERE branch_id IS NOT NULL)) FROM branch_ops
  UNION ALL SELECT 'branch_ops', 'missing_reference', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM branch_ops
)
SELECT * FROM nn UNION ALL SELECT * FROM dk UNION ALL SELECT * FROM ml UNION ALL SELECT * FROM refs

-- One row per column of the five report sources: row, NULL and distinct counts,
-- least and greatest value as text, and the longest string.
SELECT 'bank_customer' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows,
       count(*) - count(customer_id) AS n_nulls, count(DISTINCT customer_id) AS n_distinct,
       CAST(min(customer_id) AS VARCHAR) AS min_value, CAST(max(customer_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS table_name, 'name' AS column_name, count(*) AS n_rows,
       count(*) - count(name) AS n_nulls, count(DISTINCT name) AS n_distinct,
       CAST(min(name) AS VARCHAR) AS min_value, CAST(max(name) AS VARCHAR) AS max_value, CAST(max(length(name)) AS INTEGER) AS max_length
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS table_name, 'email' AS column_name, count(*) AS n_rows,
       count(*) - count(email) AS n_nulls, count(DISTINCT email) AS n_distinct,
       CAST(min(email) AS VARCHAR) AS min_value, CAST(max(email) AS VARCHAR) AS max_value, CAST(max(length(email)) AS INTEGER) AS max_length
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS table_name, 'phone' AS column_name, count(*) AS n_rows,
       count(*) - count(phone) AS n_nulls, count(DISTINCT phone) AS n_distinct,
       CAST(min(phone) AS VARCHAR) AS min_value, CAST(max(phone) AS VARCHAR) AS max_value, CAST(max(length(phone)) AS INTEGER) AS max_length
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS table_name, 'address' AS column_name, count(*) AS n_rows,
       count(*) - count(address) AS n_nulls, count(DISTINCT address) AS n_distinct,
       CAST(min(address) AS VARCHAR) AS min_value, CAST(max(address) AS VARCHAR) AS max_value, CAST(max(length(address)) AS INTEGER) AS max_length
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS table_name, 'created_date' AS column_name, count(*) AS n_rows,
       count(*) - count(created_date) AS n_nulls, count(DISTINCT created_date) AS n_distinct,
       strftime(min(created_date), '%Y-%m-%d') AS min_value, strftime(max(created_date), '%Y-%m-%d') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_customer
UNION ALL
SELECT 'bank_account' AS table_name, 'account_id' AS column_name, count(*) AS n_rows,
       count(*) - count(account_id) AS n_nulls, count(DISTINCT account_id) AS n_distinct,
       CAST(min(account_id) AS VARCHAR) AS min_value, CAST(max(account_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_account
UNION ALL
SELECT 'bank_account' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows,
       count(*) - count(customer_id) AS n_nulls, count(DISTINCT customer_id) AS n_distinct,
       CAST(min(customer_id) AS VARCHAR) AS min_value, CAST(max(customer_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_account
UNION ALL
SELECT 'bank_account' AS table_name, 'branch_id' AS column_name, count(*) AS n_rows,
       count(*) - count(branch_id) AS n_nulls, count(DISTINCT branch_id) AS n_distinct,
       CAST(min(branch_id) AS VARCHAR) AS min_value, CAST(max(branch_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_account
UNION ALL
SELECT 'bank_account' AS table_name, 'account_number' AS column_name, count(*) AS n_rows,
       count(*) - count(account_number) AS n_nulls, count(DISTINCT account_number) AS n_distinct,
       CAST(min(account_number) AS VARCHAR) AS min_value, CAST(max(account_number) AS VARCHAR) AS max_value, CAST(max(length(account_number)) AS INTEGER) AS max_length
FROM bank_account
UNION ALL
SELECT 'bank_account' AS table_name, 'account_type' AS column_name, count(*) AS n_rows,
       count(*) - count(account_type) AS n_nulls, count(DISTINCT account_type) AS n_distinct,
       CAST(min(account_type) AS VARCHAR) AS min_value, CAST(max(account_type) AS VARCHAR) AS max_value, CAST(max(length(account_type)) AS INTEGER) AS max_length
FROM bank_account
UNION ALL
SELECT 'bank_account' AS table_name, 'balance' AS column_name, count(*) AS n_rows,
       count(*) - count(balance) AS n_nulls, count(DISTINCT balance) AS n_distinct,
       CAST(min(balance) AS VARCHAR) AS min_value, CAST(max(balance) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_account
UNION ALL
SELECT 'bank_account' AS table_name, 'opened_date' AS column_name, count(*) AS n_rows,
       count(*) - count(opened_date) AS n_nulls, count(DISTINCT opened_date) AS n_distinct,
       strftime(min(opened_date), '%Y-%m-%d') AS min_value, strftime(max(opened_date), '%Y-%m-%d') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_account
UNION ALL
SELECT 'bank_txn' AS table_name, 'transaction_id' AS column_name, count(*) AS n_rows,
       count(*) - count(transaction_id) AS n_nulls, count(DISTINCT transaction_id) AS n_distinct,
       CAST(min(transaction_id) AS VARCHAR) AS min_value, CAST(max(transaction_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_txn
UNION ALL
SELECT 'bank_txn' AS table_name, 'account_id' AS column_name, count(*) AS n_rows,
       count(*) - count(account_id) AS n_nulls, count(DISTINCT account_id) AS n_distinct,
       CAST(min(account_id) AS VARCHAR) AS min_value, CAST(max(account_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_txn
UNION ALL
SELECT 'bank_txn' AS table_name, 'transaction_type' AS column_name, count(*) AS n_rows,
       count(*) - count(transaction_type) AS n_nulls, count(DISTINCT transaction_type) AS n_distinct,
       CAST(min(transaction_type) AS VARCHAR) AS min_value, CAST(max(transaction_type) AS VARCHAR) AS max_value, CAST(max(length(transaction_type)) AS INTEGER) AS max_length
FROM bank_txn
UNION ALL
SELECT 'bank_txn' AS table_name, 'amount' AS column_name, count(*) AS n_rows,
       count(*) - count(amount) AS n_nulls, count(DISTINCT amount) AS n_distinct,
       CAST(min(amount) AS VARCHAR) AS min_value, CAST(max(amount) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_txn
UNION ALL
SELECT 'bank_txn' AS table_name, 'transaction_date' AS column_name, count(*) AS n_rows,
       count(*) - count(transaction_date) AS n_nulls, count(DISTINCT transaction_date) AS n_distinct,
       strftime(min(transaction_date), '%Y-%m-%d') AS min_value, strftime(max(transaction_date), '%Y-%m-%d') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_txn
UNION ALL
SELECT 'bank_txn' AS table_name, 'description' AS column_name, count(*) AS n_rows,
       count(*) - count(description) AS n_nulls, count(DISTINCT description) AS n_distinct,
       CAST(min(description) AS VARCHAR) AS min_value, CAST(max(description) AS VARCHAR) AS max_value, CAST(max(length(description)) AS INTEGER) AS max_length
FROM bank_txn
UNION ALL
SELECT 'bank_txn' AS table_name, 'loaded_at' AS column_name, count(*) AS n_rows,
       count(*) - count(loaded_at) AS n_nulls, count(DISTINCT loaded_at) AS n_distinct,
       strftime(min(loaded_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(loaded_at), '%Y-%m-%d %H:%M:%S') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_txn
UNION ALL
SELECT 'bank_branch' AS table_name, 'branch_id' AS column_name, count(*) AS n_rows,
       count(*) - count(branch_id) AS n_nulls, count(DISTINCT branch_id) AS n_distinct,
       CAST(min(branch_id) AS VARCHAR) AS min_value, CAST(max(branch_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM bank_branch
UNION ALL
SELECT 'bank_branch' AS table_name, 'branch_name' AS column_name, count(*) AS n_rows,
       count(*) - count(branch_name) AS n_nulls, count(DISTINCT branch_name) AS n_distinct,
       CAST(min(branch_name) AS VARCHAR) AS min_value, CAST(max(branch_name) AS VARCHAR) AS max_value, CAST(max(length(branch_name)) AS INTEGER) AS max_length
FROM bank_branch
UNION ALL
SELECT 'bank_branch' AS table_name, 'branch_code' AS column_name, count(*) AS n_rows,
       count(*) - count(branch_code) AS n_nulls, count(DISTINCT branch_code) AS n_distinct,
       CAST(min(branch_code) AS VARCHAR) AS min_value, CAST(max(branch_code) AS VARCHAR) AS max_value, CAST(max(length(branch_code)) AS INTEGER) AS max_length
FROM bank_branch
UNION ALL
SELECT 'bank_branch' AS table_name, 'city' AS column_name, count(*) AS n_rows,
       count(*) - count(city) AS n_nulls, count(DISTINCT city) AS n_distinct,
       CAST(min(city) AS VARCHAR) AS min_value, CAST(max(city) AS VARCHAR) AS max_value, CAST(max(length(city)) AS INTEGER) AS max_length
FROM bank_branch
UNION ALL
SELECT 'bank_branch' AS table_name, 'state' AS column_name, count(*) AS n_rows,
       count(*) - count(state) AS n_nulls, count(DISTINCT state) AS n_distinct,
       CAST(min(state) AS VARCHAR) AS min_value, CAST(max(state) AS VARCHAR) AS max_value, CAST(max(length(state)) AS INTEGER) AS max_length
FROM bank_branch
UNION ALL
SELECT 'bank_branch' AS table_name, 'country' AS column_name, count(*) AS n_rows,
       count(*) - count(country) AS n_nulls, count(DISTINCT country) AS n_distinct,
       CAST(min(country) AS VARCHAR) AS min_value, CAST(max(country) AS VARCHAR) AS max_value, CAST(max(length(country)) AS INTEGER) AS max_length
FROM bank_branch
UNION ALL
SELECT 'branch_ops' AS table_name, 'branch_id' AS column_name, count(*) AS n_rows,
       count(*) - count(branch_id) AS n_nulls, count(DISTINCT branch_id) AS n_distinct,
       CAST(min(branch_id) AS VARCHAR) AS min_value, CAST(max(branch_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM branch_ops
UNION ALL
SELECT 'branch_ops' AS table_name, 'region' AS column_name, count(*) AS n_rows,
       count(*) - count(region) AS n_nulls, count(DISTINCT region) AS n_distinct,
       CAST(min(region) AS VARCHAR) AS min_value, CAST(max(region) AS VARCHAR) AS max_value, CAST(max(length(region)) AS INTEGER) AS max_length
FROM branch_ops
UNION ALL
SELECT 'branch_ops' AS table_name, 'manager_name' AS column_name, count(*) AS n_rows,
       count(*) - count(manager_name) AS n_nulls, count(DISTINCT manager_name) AS n_distinct,
       CAST(min(manager_name) AS VARCHAR) AS min_value, CAST(max(manager_name) AS VARCHAR) AS max_value, CAST(max(length(manager_name)) AS INTEGER) AS max_length
FROM branch_ops
UNION ALL
SELECT 'branch_ops' AS table_name, 'last_audit_date' AS column_name, count(*) AS n_rows,
       count(*) - count(last_audit_date) AS n_nulls, count(DISTINCT last_audit_date) AS n_distinct,
       strftime(min(last_audit_date), '%Y-%m-%d') AS min_value, strftime(max(last_audit_date), '%Y-%m-%d') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM branch_ops
UNION ALL
SELECT 'branch_ops' AS table_name, 'is_active' AS column_name, count(*) AS n_rows,
       count(*) - count(is_active) AS n_nulls, count(DISTINCT is_active) AS n_distinct,
       CAST(min(is_active) AS VARCHAR) AS min_value, CAST(max(is_active) AS VARCHAR) AS max_value, CAST(max(length(is_active)) AS INTEGER) AS max_length
FROM branch_ops

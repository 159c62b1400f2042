WITH v AS (
  SELECT transaction_id, count(DISTINCT (account_id, transaction_type, amount, transaction_date, description)) AS n_versions
  FROM bank_txn GROUP BY transaction_id
)
SELECT t.transaction_id, count(*) AS n_rows, any_value(v.n_versions) AS n_versions,
       CASE WHEN any_value(v.n_versions) = 1 THEN 'redelivery' ELSE 'conflict' END AS kind,
       min(t.loaded_at) AS first_loaded, max(t.loaded_at) AS last_loaded
FROM bank_txn t JOIN v ON t.transaction_id = v.transaction_id
GROUP BY t.transaction_id
HAVING count(*) > 1

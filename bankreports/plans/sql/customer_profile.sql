-- One profile row per customer over current transaction versions.
WITH current_txn AS (
  SELECT transaction_id, account_id, transaction_type, amount, transaction_date, description, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY loaded_at DESC, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
                   transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
        FROM bank_txn) v
  WHERE rn = 1
),
ids AS (SELECT DISTINCT customer_id FROM bank_customer),
acc AS (
  SELECT customer_id, count(DISTINCT account_id) AS n_accounts, count(DISTINCT branch_id) AS n_branches
  FROM bank_account WHERE customer_id IS NOT NULL GROUP BY customer_id
),
pairs AS (SELECT DISTINCT customer_id, account_id FROM bank_account WHERE customer_id IS NOT NULL),
tx AS (
  SELECT p.customer_id, count(*) AS n_txn, sum(c.amount) AS amount, max(c.transaction_date) AS last_date
  FROM pairs p JOIN current_txn c ON c.account_id = p.account_id GROUP BY p.customer_id
)
SELECT ids.customer_id, coalesce(acc.n_accounts, 0) AS n_accounts, coalesce(acc.n_branches, 0) AS n_branches,
       coalesce(tx.n_txn, 0) AS n_txn, CAST(coalesce(tx.amount, 0) AS DECIMAL(38,2)) AS amount,
       tx.last_date AS last_transaction_date
FROM ids LEFT JOIN acc USING (customer_id) LEFT JOIN tx USING (customer_id)

WITH firsts AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at ASC, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
             transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
  FROM bank_txn
), owners AS (
  SELECT account_id, min(customer_id) AS customer_id FROM bank_account WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT f.transaction_id, f.account_id, o.customer_id, f.amount, f.transaction_date, f.loaded_at
FROM firsts f LEFT JOIN owners o ON f.account_id = o.account_id
WHERE f.rn = 1 AND f.amount >= 10000.00

WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
               transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
    FROM bank_txn) WHERE rn = 1
), owner AS (
  SELECT account_id, min(branch_id) AS branch_id FROM bank_account
  WHERE account_id IS NOT NULL AND branch_id IS NOT NULL GROUP BY account_id
)
SELECT c.transaction_id, o.branch_id, c.account_id, c.amount, c.transaction_date
FROM cur c JOIN owner o ON c.account_id = o.account_id

-- Deposits matched by a withdrawal of at least 90% within two days on the same account.
WITH current_txn AS (
  SELECT transaction_id, account_id, transaction_type, amount, transaction_date, description, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY loaded_at DESC, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
                   transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
        FROM bank_txn) v
  WHERE rn = 1
),
c AS (
  SELECT *, upper(trim(transaction_type)) AS t FROM current_txn
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL AND amount > 0
),
m AS (
  SELECT d.account_id, d.transaction_id AS deposit_id, d.transaction_date AS deposit_date,
         d.amount AS deposit_amount, w.transaction_id AS withdrawal_id,
         w.transaction_date AS withdrawal_date, w.amount AS withdrawal_amount,
         row_number() OVER (PARTITION BY d.transaction_id
                            ORDER BY w.transaction_date, w.transaction_id) AS rn
  FROM c d JOIN c w
    ON d.account_id = w.account_id AND d.t = 'DEPOSIT' AND w.t = 'WITHDRAWAL'
   AND w.transaction_date BETWEEN d.transaction_date AND d.transaction_date + 2
   AND w.amount * 10 >= d.amount * 9
)
SELECT account_id, deposit_id, deposit_date, deposit_amount, withdrawal_id, withdrawal_date, withdrawal_amount
FROM m WHERE rn = 1

-- Share of round-thousand amounts among accounts with at least five current transactions.
WITH current_txn AS (
  SELECT transaction_id, account_id, transaction_type, amount, transaction_date, description, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY loaded_at DESC, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
                   transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
        FROM bank_txn) v
  WHERE rn = 1
)
SELECT account_id, count(*) AS n_txn,
       count(*) FILTER (WHERE amount > 0 AND amount % 1000 = 0) AS n_round,
       CAST(count(*) FILTER (WHERE amount > 0 AND amount % 1000 = 0) AS DOUBLE) / count(*) AS round_share
FROM current_txn WHERE account_id IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id HAVING count(*) >= 5

-- Accounts with 3+ current deposits in [8500, 10000) within 21 days of a qualifying date.
WITH current_txn AS (
  SELECT transaction_id, account_id, transaction_type, amount, transaction_date, description, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY loaded_at DESC, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
                   transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
        FROM bank_txn) v
  WHERE rn = 1
),
q AS (
  SELECT account_id, transaction_date, amount FROM current_txn
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
    AND upper(trim(transaction_type)) = 'DEPOSIT' AND amount >= 8500.00 AND amount < 10000.00
),
w AS (
  SELECT s.account_id, s.transaction_date AS d, count(*) AS cnt, sum(q.amount) AS amt
  FROM (SELECT DISTINCT account_id, transaction_date FROM q) s
  JOIN q ON q.account_id = s.account_id
        AND q.transaction_date BETWEEN s.transaction_date AND s.transaction_date + 20
  GROUP BY s.account_id, s.transaction_date
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY cnt DESC, d ASC) AS rn FROM w
)
SELECT account_id, CAST(cnt AS BIGINT) AS max_in_window, d AS window_start,
       CAST(amt AS DECIMAL(38,2)) AS window_amount
FROM r WHERE rn = 1 AND cnt >= 3

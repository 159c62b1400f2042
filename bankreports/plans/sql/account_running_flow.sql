-- Daily net flow per account and its running total.
WITH d AS (
  SELECT account_id, transaction_date,
         CAST(sum(CASE upper(trim(transaction_type)) WHEN 'DEPOSIT' THEN amount
                   WHEN 'WITHDRAWAL' THEN -amount ELSE 0 END) AS DECIMAL(38,2)) AS day_net
  FROM bank_txn
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
  GROUP BY account_id, transaction_date
)
SELECT account_id, transaction_date, day_net,
       CAST(sum(day_net) OVER (PARTITION BY account_id ORDER BY transaction_date) AS DECIMAL(38,2)) AS running_net
FROM d

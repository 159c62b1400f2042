WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
               transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
    FROM bank_txn) WHERE rn = 1
), r AS (
  SELECT account_id, amount, transaction_date, upper(trim(transaction_type)) AS typ
  FROM cur WHERE account_id IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, count(*) AS n_txns,
  CAST(coalesce(sum(amount) FILTER (WHERE typ = 'DEPOSIT'), 0) AS DECIMAL(38,2)) AS deposits,
  CAST(coalesce(sum(amount) FILTER (WHERE typ = 'WITHDRAWAL'), 0) AS DECIMAL(38,2)) AS withdrawals,
  CAST(coalesce(sum(amount) FILTER (WHERE typ = 'DEPOSIT'), 0) - coalesce(sum(amount) FILTER (WHERE typ = 'WITHDRAWAL'), 0) AS DECIMAL(38,2)) AS net,
  max(transaction_date) AS last_date
FROM r GROUP BY account_id

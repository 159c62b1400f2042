-- Current transactions more than three population deviations above their account's mean.
WITH current_txn AS (
  SELECT transaction_id, account_id, transaction_type, amount, transaction_date, description, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY loaded_at DESC, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
                   transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
        FROM bank_txn) v
  WHERE rn = 1
),
c AS (SELECT * FROM current_txn WHERE account_id IS NOT NULL AND amount IS NOT NULL),
s AS (
  SELECT account_id, count(*) AS n, CAST(sum(amount) / count(*) AS DOUBLE) AS account_mean,
         stddev_pop(CAST(amount AS DOUBLE)) AS sd
  FROM c GROUP BY account_id
)
SELECT c.transaction_id, c.account_id, c.amount, s.account_mean,
       (CAST(c.amount AS DOUBLE) - s.account_mean) / s.sd AS z
FROM c JOIN s USING (account_id)
WHERE s.n >= 10 AND s.sd > 0 AND CAST(c.amount AS DOUBLE) > s.account_mean + 3 * s.sd

WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
               transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
    FROM bank_txn) WHERE rn = 1
), owner AS (
  SELECT account_id, min(upper(regexp_replace(account_type, '^\s+|\s+$', '', 'g'))) AS account_type
  FROM bank_account WHERE account_id IS NOT NULL GROUP BY account_id
), t AS (
  SELECT c.transaction_id, c.account_id, o.account_type,
         upper(regexp_replace(c.transaction_type, '^\s+|\s+$', '', 'g')) AS txn_type,
         c.amount, c.transaction_date, ln(1 + abs(CAST(c.amount AS DOUBLE))) AS x
  FROM cur c LEFT JOIN owner o ON c.account_id = o.account_id
  WHERE c.account_id IS NOT NULL AND c.amount IS NOT NULL
), a AS (
  SELECT account_id, count(*) AS a_n, avg(x) AS a_mean, stddev_samp(x) AS a_std FROM t GROUP BY account_id
), p AS (
  SELECT account_type, txn_type, avg(x) AS p_mean, stddev_samp(x) AS p_std FROM t GROUP BY account_type, txn_type
), z AS (
  SELECT t.transaction_id, t.account_id, t.amount, t.transaction_date,
         CASE WHEN a.a_n >= 5 AND a.a_std > 0 THEN (t.x - a.a_mean) / a.a_std END AS account_z,
         CASE WHEN p.p_std > 0 THEN (t.x - p.p_mean) / p.p_std END AS peer_z
  FROM t JOIN a ON t.account_id = a.account_id
  LEFT JOIN p ON t.account_type = p.account_type AND t.txn_type = p.txn_type
)
SELECT *, greatest(coalesce(account_z, 0.0), coalesce(peer_z, 0.0), 0.0) AS score FROM z

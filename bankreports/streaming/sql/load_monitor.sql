WITH h AS (
  SELECT date_trunc('hour', loaded_at) AS hour_start, * FROM bank_txn
), firsts AS (
  SELECT transaction_id, min(hour_start) AS first_hour FROM h GROUP BY transaction_id
)
SELECT h.hour_start, count(*) AS n_rows, count(DISTINCT h.transaction_id) AS n_ids,
  count(DISTINCT h.transaction_id) FILTER (WHERE h.hour_start = f.first_hour) AS n_new_ids,
  CAST(sum(h.amount) AS DECIMAL(38,2)) AS amount, count(*) FILTER (WHERE h.amount IS NULL) AS n_null_amount
FROM h JOIN firsts f ON h.transaction_id = f.transaction_id
GROUP BY h.hour_start

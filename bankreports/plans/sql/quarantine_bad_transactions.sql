WITH known AS (SELECT DISTINCT account_id FROM bank_account WHERE account_id IS NOT NULL),
r AS (
  SELECT t.*,
    list_filter([
      CASE WHEN t.account_id IS NULL THEN 'missing_account' END,
      CASE WHEN t.account_id IS NOT NULL AND k.account_id IS NULL THEN 'unknown_account' END,
      CASE WHEN t.transaction_type IS NULL THEN 'missing_type' END,
      CASE WHEN t.transaction_type IS NOT NULL
            AND upper(trim(t.transaction_type, E' \t\n\r')) NOT IN ('DEPOSIT', 'WITHDRAWAL') THEN 'bad_type' END,
      CASE WHEN t.amount IS NULL THEN 'missing_amount' END,
      CASE WHEN t.amount < 0 THEN 'negative_amount' END,
      CASE WHEN t.transaction_date IS NULL THEN 'missing_date' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM bank_txn t LEFT JOIN known k ON t.account_id = k.account_id
)
SELECT * FROM r WHERE len(reasons) > 0

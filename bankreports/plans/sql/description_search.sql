-- Transactions whose description mentions 'cash' in any letter case.
SELECT transaction_id, account_id, amount, transaction_date, description
FROM bank_txn WHERE contains(lower(description), 'cash')

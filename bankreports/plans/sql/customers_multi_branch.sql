-- Customers with accounts at three or more branches.
SELECT customer_id, count(DISTINCT branch_id) AS n_branches, count(DISTINCT account_id) AS n_accounts
FROM bank_account WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT branch_id) >= 3

WITH f AS (SELECT DISTINCT * FROM branch_ops_feed),
t AS (SELECT row_number() OVER () AS tid, * FROM bank_txn),
a AS (SELECT row_number() OVER () AS aid, * FROM bank_account),
p AS (
  SELECT t.tid, a.aid, t.transaction_id, t.account_id, a.branch_id, t.amount, t.transaction_date
  FROM t JOIN a ON t.account_id = a.account_id
),
c AS (
  SELECT p.tid, p.aid, f.change_type, f.region, f.is_active,
         row_number() OVER (PARTITION BY p.tid, p.aid ORDER BY f.changed_at DESC,
           CASE f.change_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 ELSE 3 END DESC,
           f.region DESC NULLS LAST, f.manager_name DESC NULLS LAST,
           f.last_audit_date DESC NULLS LAST, f.is_active DESC NULLS LAST) AS rn
  FROM p JOIN f ON f.branch_id = p.branch_id
   AND f.changed_at < CAST(p.transaction_date + INTERVAL 1 DAY AS TIMESTAMP)
)
SELECT p.transaction_id, p.account_id, p.branch_id, p.amount, p.transaction_date,
       CASE WHEN c.change_type <> 'D' THEN c.region END AS region,
       CASE WHEN c.change_type <> 'D' THEN c.is_active END AS is_active
FROM p LEFT JOIN c ON c.tid = p.tid AND c.aid = p.aid AND c.rn = 1

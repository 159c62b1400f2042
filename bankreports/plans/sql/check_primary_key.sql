WITH d AS (SELECT DISTINCT * FROM branch_ops)
SELECT o.branch_id, count(*) AS n_rows,
       (SELECT count(*) FROM d WHERE d.branch_id IS NOT DISTINCT FROM o.branch_id) AS n_distinct
FROM branch_ops o
GROUP BY o.branch_id
HAVING count(*) > 1 OR o.branch_id IS NULL

WITH f AS (SELECT DISTINCT * FROM branch_ops_feed),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY branch_id
    ORDER BY changed_at DESC,
             CASE change_type WHEN 'D' THEN 0 WHEN 'U' THEN 1 WHEN 'I' THEN 2 ELSE 3 END,
             region DESC NULLS LAST, manager_name DESC NULLS LAST,
             last_audit_date DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
  FROM f
)
SELECT branch_id, region, manager_name, last_audit_date, is_active FROM branch_ops o
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.branch_id = o.branch_id)
UNION ALL
SELECT branch_id, region, manager_name, last_audit_date, is_active FROM ranked
WHERE rn = 1 AND change_type <> 'D'

WITH f AS (SELECT DISTINCT branch_id, region, manager_name, last_audit_date, is_active, change_type, changed_at FROM branch_ops_feed),
o AS (
  SELECT *, lead(changed_at) OVER (
    PARTITION BY branch_id
    ORDER BY changed_at, CASE change_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 END,
             region NULLS FIRST, manager_name NULLS FIRST, last_audit_date NULLS FIRST, is_active NULLS FIRST) AS nxt
  FROM f
)
SELECT branch_id, region, manager_name, last_audit_date, is_active, change_type,
       changed_at AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current
FROM o WHERE change_type IN ('I', 'U')

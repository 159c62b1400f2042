WITH e0 AS (WITH f AS (SELECT DISTINCT * FROM branch_ops_feed),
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
),
a AS (SELECT branch_id, region, manager_name, last_audit_date, is_active, count(*) AS n FROM branch_ops GROUP BY ALL),
e AS (SELECT branch_id, region, manager_name, last_audit_date, is_active, count(*) AS n FROM e0 GROUP BY ALL)
SELECT CASE WHEN coalesce(e.n, 0) > coalesce(a.n, 0) THEN 'missing' ELSE 'extra' END AS side,
       CASE WHEN a.n IS NULL THEN e.branch_id ELSE a.branch_id END AS branch_id, CASE WHEN a.n IS NULL THEN e.region ELSE a.region END AS region, CASE WHEN a.n IS NULL THEN e.manager_name ELSE a.manager_name END AS manager_name, CASE WHEN a.n IS NULL THEN e.last_audit_date ELSE a.last_audit_date END AS last_audit_date, CASE WHEN a.n IS NULL THEN e.is_active ELSE a.is_active END AS is_active, abs(coalesce(e.n, 0) - coalesce(a.n, 0)) AS n_rows
FROM a FULL OUTER JOIN e ON a.branch_id IS NOT DISTINCT FROM e.branch_id AND a.region IS NOT DISTINCT FROM e.region AND a.manager_name IS NOT DISTINCT FROM e.manager_name AND a.last_audit_date IS NOT DISTINCT FROM e.last_audit_date AND a.is_active IS NOT DISTINCT FROM e.is_active
WHERE coalesce(e.n, 0) <> coalesce(a.n, 0)

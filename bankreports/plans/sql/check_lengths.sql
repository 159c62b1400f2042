SELECT 'max_length' AS rule, 'region' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(region) > 50) AS violations FROM branch_ops
UNION ALL SELECT 'max_length', 'manager_name', 100, count(*) FILTER (WHERE length(manager_name) > 100) FROM branch_ops
UNION ALL SELECT 'max_length', 'is_active', 1, count(*) FILTER (WHERE length(is_active) > 1) FROM branch_ops

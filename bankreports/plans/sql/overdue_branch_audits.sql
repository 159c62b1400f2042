-- Active branches with a missing audit or one more than 365 days before 2025-01-01.
SELECT branch_id, region, last_audit_date, CAST(DATE '2025-01-01' - last_audit_date AS INTEGER) AS days_since
FROM (SELECT DISTINCT * FROM branch_ops WHERE is_active = 'Y') d
WHERE last_audit_date IS NULL OR DATE '2025-01-01' - last_audit_date > 365

-- Both silver project tables, one after the other.
SELECT *, 'INSTALLED' AS der_status FROM ({{silver_install_der}})
UNION ALL BY NAME
SELECT *, 'PLANNED' AS der_status FROM ({{silver_planned_der}})

(WITH feed AS (FROM utility1_circuits)
 SELECT 'utility1_circuits' AS table_name, * FROM ({{column_profile}}))
UNION ALL
(WITH feed AS (FROM utility2_circuits) SELECT 'utility2_circuits', * FROM ({{column_profile}}))
UNION ALL
(WITH feed AS (FROM utility1_install_der)
 SELECT 'utility1_install_der', * FROM ({{column_profile}}))
UNION ALL
(WITH feed AS (FROM utility2_install_der)
 SELECT 'utility2_install_der', * FROM ({{column_profile}}))
UNION ALL
(WITH feed AS (FROM utility1_planned_der)
 SELECT 'utility1_planned_der', * FROM ({{column_profile}}))
UNION ALL
(WITH feed AS (FROM utility2_planned_der)
 SELECT 'utility2_planned_der', * FROM ({{column_profile}}))

-- Every delivered row of the four project feeds, with its table's name.
SELECT *, 'utility' || utility_id || '_' || feed AS table_name
FROM (
    SELECT *, 'install_der' AS feed FROM ({{installed_rows}})
    UNION ALL BY NAME
    SELECT *, 'planned_der' AS feed FROM ({{planned_rows}})
)

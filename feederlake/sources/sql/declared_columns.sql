-- The source columns of the six feeds, in table order.
SELECT * FROM (
    SELECT 'utility1' AS utility, 'circuits' AS feed, row_number() OVER () AS place, *
    FROM (DESCRIBE utility1_circuits)
    UNION ALL
    SELECT 'utility2', 'circuits', row_number() OVER (), * FROM (DESCRIBE utility2_circuits)
    UNION ALL
    SELECT 'utility1', 'install_der', row_number() OVER (), * FROM (DESCRIBE utility1_install_der)
    UNION ALL
    SELECT 'utility2', 'install_der', row_number() OVER (), * FROM (DESCRIBE utility2_install_der)
    UNION ALL
    SELECT 'utility1', 'planned_der', row_number() OVER (), * FROM (DESCRIBE utility1_planned_der)
    UNION ALL
    SELECT 'utility2', 'planned_der', row_number() OVER (), * FROM (DESCRIBE utility2_planned_der)
)
WHERE column_name NOT IN ('record_id', 'ingestion_timestamp', 'ingestion_date')

WITH cells AS (
    (WITH feed AS (FROM utility1_circuits)
     SELECT 'utility1_circuits' AS table_name, * FROM ({{numeric_cells}}))
    UNION ALL
    (WITH feed AS (FROM utility2_circuits)
     SELECT 'utility2_circuits' AS table_name, * FROM ({{numeric_cells}}))
    UNION ALL
    (WITH feed AS (FROM utility1_install_der)
     SELECT 'utility1_install_der' AS table_name, * FROM ({{numeric_cells}}))
    UNION ALL
    (WITH feed AS (FROM utility2_install_der)
     SELECT 'utility2_install_der' AS table_name, * FROM ({{numeric_cells}}))
    UNION ALL
    (WITH feed AS (FROM utility1_planned_der)
     SELECT 'utility1_planned_der' AS table_name, * FROM ({{numeric_cells}}))
    UNION ALL
    (WITH feed AS (FROM utility2_planned_der)
     SELECT 'utility2_planned_der' AS table_name, * FROM ({{numeric_cells}}))
), classes AS (
    SELECT table_name, column_name, date_trunc('month', ingestion_date)::DATE AS load_month,
           concat(sign(number), ' ', floor(log10(nullif(abs(number), 0)) + 0.5)::INTEGER) AS class,
           count(*) AS members
    FROM cells
    WHERE isfinite(number)
    GROUP BY ALL
), months AS (
    SELECT table_name, column_name, load_month,
           lag(load_month) OVER (PARTITION BY table_name, column_name ORDER BY load_month)
               AS previous_month,
           sum(members)::BIGINT AS value_count
    FROM classes
    GROUP BY table_name, column_name, load_month
), shares AS (
    SELECT *, members / value_count AS share
    FROM classes JOIN months USING (table_name, column_name, load_month)
)
SELECT later.table_name, later.column_name, later.load_month, later.previous_month,
       later.value_count, sum(greatest(later.share - coalesce(earlier.share, 0), 0)) AS distance
FROM shares AS later
LEFT JOIN shares AS earlier
    ON earlier.table_name = later.table_name AND earlier.column_name = later.column_name
    AND earlier.class = later.class AND earlier.load_month = later.previous_month
WHERE later.previous_month IS NOT NULL
GROUP BY ALL

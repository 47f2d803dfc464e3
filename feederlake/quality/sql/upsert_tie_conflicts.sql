WITH latest_day AS (
    SELECT * FROM (
        SELECT 'utility1_install_der' AS table_name, projectid AS project_id, *
        FROM utility1_install_der
        UNION ALL BY NAME
        SELECT 'utility2_install_der' AS table_name, der_id AS project_id, *
        FROM utility2_install_der
        UNION ALL BY NAME
        SELECT 'utility1_planned_der' AS table_name, projectid AS project_id, *
        FROM utility1_planned_der
        UNION ALL BY NAME
        SELECT 'utility2_planned_der' AS table_name,
               interconnection_queue_request_id AS project_id, *
        FROM utility2_planned_der
    )
    WHERE trim(project_id, ' ') <> ''
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY table_name, project_id)
), variants AS (
    SELECT table_name, project_id, count(*) AS variant_count
    FROM (SELECT DISTINCT * EXCLUDE (record_id, ingestion_timestamp) FROM latest_day)
    GROUP BY ALL
)
SELECT table_name, project_id, ingestion_date, count(*) AS row_count, variant_count,
       last(record_id ORDER BY ingestion_timestamp, record_id) AS winning_record_id
FROM latest_day JOIN variants USING (table_name, project_id)
WHERE variant_count > 1
GROUP BY ALL

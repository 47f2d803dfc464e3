SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM (
    SELECT 'circuit_loads' AS table_name, circuit_id AS key_value, record_id, ingestion_timestamp
    FROM circuit_loads
    UNION ALL
    SELECT 'planned_projects', project_id, record_id, ingestion_timestamp FROM planned_projects
    UNION ALL
    SELECT 'installations', installation_id, record_id, ingestion_timestamp FROM installations
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

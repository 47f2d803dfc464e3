WITH oldest AS (
    SELECT * FROM ({{project_rows}})
    WHERE trim(project_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY table_name, project_id
                               ORDER BY ingestion_date, ingestion_timestamp, record_id) = 1
)
SELECT utility_id, project_id, planned.ingestion_date AS first_planned,
       built.ingestion_date AS first_installed,
       (first_installed - first_planned)::INTEGER AS lead_days,
       planned.nameplate_rating_mw AS planned_mw, built.nameplate_rating_mw AS installed_mw
FROM oldest AS planned JOIN oldest AS built USING (utility_id, project_id)
WHERE planned.feed = 'planned_der' AND built.feed = 'install_der'

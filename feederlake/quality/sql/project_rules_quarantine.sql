WITH judged AS (
    SELECT *, coalesce(trim(project_id, ' ') <> '', false) AS has_id,
           concat_ws(',',
               if(isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0,
                  NULL, 'capacity_positive'),
               if(feed = 'planned_der' AND planned_installation_date IS NULL, 'date_valid', NULL),
               if(if(feed = 'planned_der', project_id IS NULL, NOT has_id), 'id_present', NULL),
               if(table_name = 'utility2_install_der' AND service_address IS NULL,
                  'location_present', NULL),
               if(feed = 'install_der' OR project_status IN ('Planned', 'Approved'),
                  NULL, 'status_allowed')) AS failed_rules
    FROM ({{project_rows}})
), followed AS (
    SELECT *, has_id AND '' = first_value(failed_rules) OVER (
        PARTITION BY table_name, project_id
        ORDER BY ingestion_date DESC, ingestion_timestamp DESC, record_id DESC) AS resolved
    FROM judged
)
SELECT table_name, record_id, project_id, failed_rules, count(*) AS row_count, resolved
FROM followed
WHERE failed_rules <> ''
GROUP BY ALL

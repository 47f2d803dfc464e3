WITH entries AS (FROM planned_projects WHERE project_id IS NOT NULL)
SELECT * FROM ({{parsed_entries}})
QUALIFY project_status IN ('Planned', 'Approved') AND trim(circuit_id, ' ') <> ''
    AND row_number() OVER (PARTITION BY project_id
                           ORDER BY ingestion_timestamp DESC, record_id DESC) = 1

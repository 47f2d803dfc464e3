WITH states AS (
    SELECT *, (project_type, nameplate_rating_mw, circuit_id, interconnection_cost) AS figures
    FROM ({{installed_rows}})
    WHERE trim(project_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY utility_id, project_id, ingestion_date
                               ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
SELECT utility_id, project_id, ingestion_date,
       if(row_number() OVER by_day = 1, 'insert', 'update') AS change_type,
       project_type, nameplate_rating_mw, circuit_id, interconnection_cost,
       lag(nameplate_rating_mw) OVER by_day AS previous_rating_mw,
       lag(circuit_id) OVER by_day AS previous_circuit_id
FROM states
WINDOW by_day AS (PARTITION BY utility_id, project_id ORDER BY ingestion_date)
QUALIFY figures IS DISTINCT FROM lag(figures) OVER by_day

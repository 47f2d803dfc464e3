SELECT * EXCLUDE (ingestion_timestamp, record_id),
       if(project_id IS NOT NULL AND nameplate_rating_mw > 0, 'VALID', 'INVALID')
           AS data_quality_flag
FROM ({{planned_rows}})
QUALIFY row_number() OVER (
    PARTITION BY utility_id, project_id
    ORDER BY ingestion_date DESC, ingestion_timestamp DESC, record_id DESC) = 1

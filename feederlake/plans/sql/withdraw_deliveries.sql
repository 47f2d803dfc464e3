WITH faulty AS (
    SELECT file_id FROM ({{resent_files}})
    UNION
    SELECT file_id FROM ({{bronze_header_drift}}) WHERE missing_columns <> ''
), sound AS MATERIALIZED (FROM landing_files ANTI JOIN faulty USING (file_id))
SELECT * FROM (
    WITH landing_files AS (FROM sound)
    FROM ({{monthly_update}})
)

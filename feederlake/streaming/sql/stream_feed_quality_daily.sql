SELECT table_name, ingestion_timestamp::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (blank_id) AS blank_id_rows,
       count(*) FILTER (blank_circuit) AS blank_circuit_rows,
       count(*) FILTER (bad_rating) AS bad_rating_rows,
       count(*) FILTER (blank_id OR blank_circuit OR bad_rating) / count(*) AS bad_share
FROM (
    SELECT *, coalesce(trim(project_id, ' '), '') = '' AS blank_id,
           coalesce(trim(circuit_id, ' '), '') = '' AS blank_circuit,
           (isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0) IS NOT TRUE AS bad_rating
    FROM ({{project_rows}})
)
GROUP BY ALL

WITH days AS (
    SELECT utility_id, project_id, ingestion_date, planned_installation_date AS promise
    FROM ({{planned_rows}})
    WHERE trim(project_id, ' ') <> '' AND promise IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY utility_id, project_id, ingestion_date
                               ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
SELECT utility_id, project_id, arg_min(promise, ingestion_date) AS first_promised,
       arg_max(promise, ingestion_date) AS last_promised,
       (last_promised - first_promised)::INTEGER AS slip_days,
       count(*) FILTER (promise <> earlier) AS change_count
FROM (
    SELECT *, lag(promise) OVER (PARTITION BY utility_id, project_id ORDER BY ingestion_date)
              AS earlier
    FROM days
)
GROUP BY utility_id, project_id
HAVING change_count > 0

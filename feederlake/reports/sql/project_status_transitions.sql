WITH days AS (
    SELECT utility_id, project_id, ingestion_date,
           replace(upper(trim(project_status, ' ')), ' ', '_') AS status
    FROM ({{planned_rows}})
    WHERE trim(project_id, ' ') <> '' AND status <> ''
    QUALIFY row_number() OVER (PARTITION BY utility_id, project_id, ingestion_date
                               ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
), stays AS (
    SELECT * FROM days
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY utility_id, project_id ORDER BY ingestion_date)
), moves AS (
    SELECT *, lead(status) OVER by_day AS to_status,
           lead(ingestion_date) OVER by_day - ingestion_date AS duration
    FROM stays
    WINDOW by_day AS (PARTITION BY utility_id, project_id ORDER BY ingestion_date)
)
SELECT utility_id, status AS from_status, to_status, count(*) AS transition_count,
       count(DISTINCT project_id) AS project_count, avg(duration) AS avg_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL

WITH versions AS (
    SELECT utility_id, project_id, ingestion_date, upper(trim(project_status, ' ')) AS status,
           max(ingestion_date) OVER (PARTITION BY utility_id) AS latest
    FROM ({{planned_rows}})
    WHERE trim(project_id, ' ') <> ''
), plans AS (
    SELECT utility_id, min(ingestion_date) AS entered,
           min(ingestion_date) FILTER (status IN ('COMPLETED', 'CANCELLED', 'WITHDRAWN')) AS ended,
           coalesce(ended = min(ingestion_date) FILTER (status = 'COMPLETED'), false) AS built,
           date_diff('month', entered, coalesce(ended, max(latest)))::INTEGER AS duration
    FROM versions
    GROUP BY utility_id, project_id
    HAVING ended IS DISTINCT FROM entered
), steps AS (
    SELECT utility_id, months_waited, count(*) AS waiting,
           count(ended) FILTER (duration = months_waited AND built) AS completed,
           count(ended) FILTER (duration = months_waited AND NOT built) AS abandoned
    FROM (SELECT DISTINCT utility_id, duration AS months_waited FROM plans)
    JOIN plans USING (utility_id)
    WHERE duration >= months_waited
    GROUP BY ALL
), weighted AS (
    SELECT *, coalesce(product(1 - (completed + abandoned) / waiting) OVER (
                  PARTITION BY utility_id ORDER BY months_waited
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS open_share
    FROM steps
)
SELECT * EXCLUDE (open_share),
       sum(open_share * completed / waiting) OVER so_far AS completed_share,
       sum(open_share * abandoned / waiting) OVER so_far AS abandoned_share
FROM weighted
WINDOW so_far AS (PARTITION BY utility_id ORDER BY months_waited)

WITH sections AS (
    SELECT circuit_id, section_id, ingestion_date AS day,
           (nyhcpv_csv_nmaxhc, nyhcpv_csv_nvoltage, shape_length) AS figures
    FROM ({{section_days}})
), deliveries AS (
    SELECT circuit_id, day AS ingestion_date,
           lag(day) OVER (PARTITION BY circuit_id ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT circuit_id, day FROM sections)
    QUALIFY previous_date IS NOT NULL
)
SELECT circuit_id, ingestion_date, previous_date,
       count(*) FILTER (earlier.day IS NULL) AS added,
       count(*) FILTER (later.day IS NULL) AS removed,
       count(later.day - earlier.day) FILTER (later.figures IS DISTINCT FROM earlier.figures)
           AS changed,
       count(*) FILTER (later.figures IS NOT DISTINCT FROM earlier.figures) AS unchanged
FROM (FROM deliveries JOIN sections USING (circuit_id) WHERE day = ingestion_date) AS later
FULL JOIN (FROM deliveries JOIN sections USING (circuit_id) WHERE day = previous_date) AS earlier
    USING (circuit_id, ingestion_date, previous_date, section_id)
GROUP BY ALL

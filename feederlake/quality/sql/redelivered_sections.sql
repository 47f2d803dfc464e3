WITH copies AS (
    SELECT trim(nyhcpv_csv_nfeeder, ' ') AS circuit_id,
           trim(nyhcpv_csv_nsection, ' ') AS section_id,
           ingestion_date, if(isfinite(shape_length), shape_length, NULL) AS metres,
           row_number() OVER (PARTITION BY circuit_id, section_id, ingestion_date
                              ORDER BY ingestion_timestamp DESC, record_id DESC) AS age
    FROM utility1_circuits
    WHERE circuit_id <> '' AND section_id <> ''
)
SELECT circuit_id, ingestion_date, count(*) FILTER (age = 1) AS section_count,
       count(*) FILTER (age = 2) AS repeated_sections,
       sum(metres) AS summed_length, sum(metres) FILTER (age = 1) AS single_length
FROM copies
GROUP BY ALL
HAVING repeated_sections > 0

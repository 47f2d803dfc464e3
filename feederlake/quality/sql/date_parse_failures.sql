SELECT table_name, column_name, raw_text, count(*) AS row_count, max(ingestion_date) AS last_seen
FROM (
    SELECT 'utility2_circuits' AS table_name, 'hca_refresh_date' AS column_name,
           hca_refresh_date AS raw_text, ingestion_date,
           try_strptime(regexp_extract(
               hca_refresh_date,
               '^(\d{4}/\d\d/\d\d \d\d:\d\d:\d\d)(Z|[+-]((0\d|1[0-7])([0-5]\d)?|18(00)?))$', 1),
               '%Y/%m/%d %H:%M:%S') AS parsed
    FROM utility2_circuits
    UNION ALL
    SELECT 'utility2_planned_der', 'planned_installation_date', planned_installation_date,
           ingestion_date,
           try_strptime(regexp_extract(planned_installation_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')
    FROM utility2_planned_der
    UNION ALL
    SELECT 'utility2_planned_der', 'interconnection_queue_position',
           interconnection_queue_position, ingestion_date,
           try_strptime(
               regexp_extract(interconnection_queue_position, '^\d\d/\d\d/\d{4} \d\d:\d\d$'),
               '%m/%d/%Y %H:%M')
    FROM utility2_planned_der
    UNION ALL
    SELECT 'utility1_planned_der', 'inservicedate', inservicedate, ingestion_date,
           try_strptime(rtrim(regexp_extract(
               trim(inservicedate, ' '), '^\d{4}(-\d\d?-\d\d?([ T]|$)|-\d\d?$|$)'), ' T'),
               ['%Y-%m-%d', '%Y-%m', '%Y'])
    FROM utility1_planned_der
)
WHERE trim(raw_text, ' ') <> '' AND parsed IS NULL
GROUP BY ALL

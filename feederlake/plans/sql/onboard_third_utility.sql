SELECT '3' AS utility_id, trim(cells['feeder_code'], ' ') AS circuit_id,
       nominal_kv AS voltage_kv, hosting_mw AS max_hosting_capacity_mw,
       try_strptime(regexp_extract(cells['studied_on'], '^\d\d\.\d\d\.\d{4}$'), '%d.%m.%Y')::DATE
           AS hca_refresh_date,
       'Utility 3' AS data_source, 1::BIGINT AS num_segments, ingestion_date
FROM ({{csv_rows}})
WHERE folder = 'utility3/circuits' AND circuit_id <> ''
QUALIFY hosting_mw IS NOT NULL AND row_number() OVER (
    PARTITION BY circuit_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1

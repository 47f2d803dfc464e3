SELECT '3' AS utility_id, cells['site_code'] AS project_id, cells['feeder_code'] AS circuit_id,
       size_kw / 1000 AS nameplate_rating_mw, 'OPERATIONAL' AS der_category,
       if(size_kw > 0, 'VALID', 'INVALID') AS data_quality_flag, ingestion_date
FROM ({{csv_rows}})
WHERE folder = 'utility3/install_der' AND trim(project_id, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY project_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1

SELECT row_num, COLUMNS('^(circuits_phase3|nyhcpv_csv)_.*'), shape_length,
       '1' AS utility_id, 'circuits' AS data_type, source_file, ingestion_timestamp, ingestion_date
FROM ({{csv_rows}})
WHERE folder = 'utility1/circuits'

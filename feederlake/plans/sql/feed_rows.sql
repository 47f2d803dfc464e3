-- Every delivered row of the six feeds, with its key, its trimmed circuit id and its load day.
SELECT table_name, utility_id, feed, project_id AS key_value, trim(circuit_id, ' ') AS circuit_id,
       ingestion_date
FROM ({{project_rows}})
UNION ALL
SELECT 'utility1_circuits', '1', 'circuits', nyhcpv_csv_nfeeder, trim(nyhcpv_csv_nfeeder, ' '),
       ingestion_date
FROM utility1_circuits
UNION ALL
SELECT 'utility2_circuits', '2', 'circuits', master_cdf, trim(master_cdf, ' '), ingestion_date
FROM utility2_circuits

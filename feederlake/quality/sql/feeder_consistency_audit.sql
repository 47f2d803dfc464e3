SELECT trim(nyhcpv_csv_nfeeder, ' ') AS circuit_id, ingestion_date, count(*) AS row_count,
       count(DISTINCT ingestion_timestamp) AS load_count,
       count(DISTINCT nyhcpv_csv_fvoltage) AS voltage_values,
       count(DISTINCT nyhcpv_csv_fmaxhc) AS max_capacity_values,
       count(DISTINCT nyhcpv_csv_fminhc) AS min_capacity_values,
       count(DISTINCT nyhcpv_csv_fhcadate) AS analysis_time_values
FROM utility1_circuits
WHERE circuit_id <> ''
GROUP BY ALL
HAVING greatest(voltage_values, max_capacity_values, min_capacity_values, analysis_time_values) > 1

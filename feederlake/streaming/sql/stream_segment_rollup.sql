SELECT circuit_id, ingestion_date, count(*) AS num_segments,
       sum(shape_length) FILTER (isfinite(shape_length)) AS shape_length,
       max(nyhcpv_csv_fvoltage) FILTER (isfinite(nyhcpv_csv_fvoltage)) AS voltage_kv,
       max(nyhcpv_csv_fmaxhc) FILTER (isfinite(nyhcpv_csv_fmaxhc)) AS max_hosting_capacity_mw,
       min(nyhcpv_csv_fminhc) FILTER (isfinite(nyhcpv_csv_fminhc)) AS min_hosting_capacity_mw
FROM ({{section_days}})
GROUP BY ALL

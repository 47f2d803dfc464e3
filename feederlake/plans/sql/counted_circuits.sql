-- The gold rows of a table named current_circuits.
SELECT utility_id, circuit_id, voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw,
       hca_refresh_date, data_source AS circuit_data_source, shape_length, num_segments,
       data_quality_flag, ingestion_date, installed_der_count, planned_der_count
FROM current_circuits
LEFT JOIN (
    SELECT utility_id, circuit_id, count(*)::INTEGER AS installed_der_count
    FROM ({{silver_install_der}}) GROUP BY ALL
) USING (utility_id, circuit_id)
LEFT JOIN (
    SELECT utility_id, circuit_id, count(*)::INTEGER AS planned_der_count
    FROM ({{silver_planned_der}}) GROUP BY ALL
) USING (utility_id, circuit_id)

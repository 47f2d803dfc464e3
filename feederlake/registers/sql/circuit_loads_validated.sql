SELECT * EXCLUDE (record_id) FROM (
    (WITH readings AS (FROM segment_loads)
     SELECT circuit_id, avg(voltage_kv) AS voltage_kv, sum(length_km) AS total_length_km,
            sum(capacity_mva) AS total_capacity_mva, avg(load_mva) AS avg_load_mva,
            'utility1' AS source_system, ingestion_timestamp, NULL AS record_id
     FROM ({{parsed_readings}})
     GROUP BY circuit_id, ingestion_timestamp)
    UNION ALL
    (WITH readings AS (FROM circuit_loads)
     SELECT circuit_id, voltage_kv, total_length_km, total_capacity_mva, avg_load_mva,
            'utility2', ingestion_timestamp, record_id
     FROM ({{parsed_readings}}))
)
WHERE trim(circuit_id, ' ') <> '' AND round(voltage_kv, 6) > 0
  AND round(total_capacity_mva, 6) > 0 AND round(avg_load_mva, 6) >= 0
QUALIFY row_number() OVER (
    PARTITION BY circuit_id
    ORDER BY ingestion_timestamp DESC, source_system DESC, record_id DESC) = 1

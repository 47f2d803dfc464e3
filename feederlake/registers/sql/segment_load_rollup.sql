WITH readings AS (FROM segment_loads WHERE trim(circuit_id, ' ') <> '')
SELECT circuit_id, avg(voltage_kv) AS voltage_kv, sum(length_km) AS total_length_km,
       sum(capacity_mva) AS total_capacity_mva, avg(load_mva) AS avg_load_mva,
       count(segment_id) AS segment_count
FROM ({{parsed_readings}})
GROUP BY ALL

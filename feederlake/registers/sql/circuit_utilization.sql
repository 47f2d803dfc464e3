SELECT circuit_id, source_system, total_capacity_mva, avg_load_mva,
       avg_load_mva / total_capacity_mva * 100 AS utilization_pct,
       round(utilization_pct, 6) <= 100 AS within_range
FROM ({{circuit_loads_validated}})

SELECT *, 'VALID' AS data_quality_flag
FROM ({{circuit_candidates}})
WHERE max_hosting_capacity_mw IS NOT NULL

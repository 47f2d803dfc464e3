SELECT * FROM ({{silver_circuits}})
QUALIFY row_number() OVER (PARTITION BY utility_id, circuit_id ORDER BY ingestion_date DESC) = 1

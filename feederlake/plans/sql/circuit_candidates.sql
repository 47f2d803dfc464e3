-- The rows of the silver circuit table before its expectations.
SELECT * FROM ({{circuit_days}})
QUALIFY utility_id = '1'
     OR ingestion_date = max(ingestion_date) OVER (PARTITION BY utility_id, circuit_id)

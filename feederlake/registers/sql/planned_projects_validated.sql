SELECT project_id, circuit_id, technology AS technology_type, kw AS capacity_kw,
       day AS planned_commission_date, project_status, ingestion_timestamp
FROM ({{active_plans}})
WHERE kw IS NOT NULL AND day > DATE '2026-05-25'

SELECT installation_id, circuit_id, technology AS technology_type, kw AS capacity_kw,
       day AS commission_date, (day - DATE '2026-01-01')::INTEGER AS days_from_reference,
       location, ingestion_timestamp
FROM ({{current_installations}})
WHERE kw IS NOT NULL AND trim(location, ' ') <> '' AND days_from_reference <= 730

WITH entries AS (FROM installations WHERE trim(installation_id, ' ') <> '')
SELECT * FROM ({{parsed_entries}})
QUALIFY row_number() OVER (PARTITION BY installation_id
                           ORDER BY ingestion_timestamp DESC, record_id DESC) = 1

WITH starts AS (
    SELECT *, (voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw, hca_refresh_date)
              AS figures
    FROM ({{circuit_days}})
    WHERE max_hosting_capacity_mw IS NOT NULL
    QUALIFY figures IS DISTINCT FROM
            lag(figures) OVER (PARTITION BY utility_id, circuit_id ORDER BY ingestion_date)
)
SELECT utility_id, circuit_id, (row_number() OVER by_day)::INTEGER AS version_no,
       voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw, hca_refresh_date,
       ingestion_date AS valid_from, lead(ingestion_date) OVER by_day AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW by_day AS (PARTITION BY utility_id, circuit_id ORDER BY ingestion_date)

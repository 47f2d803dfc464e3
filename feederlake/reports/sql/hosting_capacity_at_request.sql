SELECT project_id, trim(r.circuit_id, ' ') AS circuit_id, queue_position, nameplate_rating_mw,
       feeder_max_hc AS capacity_mw, c.ingestion_timestamp AS capacity_loaded_at,
       if(isfinite(nameplate_rating_mw), nameplate_rating_mw <= feeder_max_hc, NULL) AS fitted
FROM ({{silver_planned_der}}) AS r
LEFT JOIN (FROM utility2_circuits WHERE isfinite(feeder_max_hc) AND trim(master_cdf, ' ') <> '') c
       ON trim(master_cdf, ' ') = trim(r.circuit_id, ' ')
       AND c.ingestion_timestamp <= queue_position
WHERE utility_id = '2' AND trim(project_id, ' ') <> '' AND queue_position IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_id
    ORDER BY c.ingestion_date DESC, c.ingestion_timestamp DESC, c.record_id DESC) = 1

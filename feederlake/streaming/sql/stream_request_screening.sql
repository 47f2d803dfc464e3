SELECT r.utility_id, record_id, project_id, trim(r.circuit_id, ' ') AS circuit_id,
       nameplate_rating_mw, max_hosting_capacity_mw,
       CASE WHEN c.circuit_id IS NULL THEN 'NO_CIRCUIT'
            WHEN (isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0) IS NOT TRUE
                THEN 'NO_RATING'
            WHEN nameplate_rating_mw > max_hosting_capacity_mw THEN 'EXCEEDS'
            WHEN nameplate_rating_mw <= min_hosting_capacity_mw
                 AND NOT isnan(min_hosting_capacity_mw) THEN 'FITS'
            ELSE 'NEEDS_STUDY' END AS screening
FROM ({{planned_rows}}) AS r
LEFT JOIN ({{silver_circuits_scd}}) AS c
       ON c.utility_id = r.utility_id AND c.circuit_id = trim(r.circuit_id, ' ')

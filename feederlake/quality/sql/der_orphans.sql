WITH circuits AS ({{silver_circuits_scd}}),
     delivered AS (SELECT DISTINCT utility_id, circuit_id FROM ({{circuit_days}}))
SELECT p.utility_id, der_status, project_id, p.circuit_id,
       CASE WHEN coalesce(trim(p.circuit_id, ' '), '') = '' THEN 'BLANK'
            WHEN c.circuit_id IS NOT NULL THEN 'PADDED'
            WHEN d.circuit_id IS NOT NULL THEN 'CIRCUIT_DROPPED'
            ELSE 'UNKNOWN' END AS reason
FROM ({{silver_projects}}) AS p
LEFT JOIN circuits AS c ON c.utility_id = p.utility_id AND c.circuit_id = trim(p.circuit_id, ' ')
LEFT JOIN delivered AS d ON d.utility_id = p.utility_id AND d.circuit_id = trim(p.circuit_id, ' ')
WHERE (c.circuit_id = p.circuit_id) IS NOT TRUE

SELECT utility_id, project_id,
       CASE WHEN installed_on IS NULL THEN if(status = 'COMPLETED', 'COMPLETED_NOT_INSTALLED', NULL)
            WHEN status IN ('CANCELLED', 'WITHDRAWN') THEN 'ABANDONED_BUT_INSTALLED'
            WHEN der_status = 'PLANNED' THEN 'LISTED_AS_PLANNED' END AS conflict,
       project_status, nameplate_rating_mw, ingestion_date AS planned_on, installed_on
FROM (SELECT *, upper(trim(project_status, ' ')) AS status FROM ({{silver_planned_der}}))
JOIN (SELECT utility_id, project_id, der_status FROM ({{gold_circuit_der}}))
    USING (utility_id, project_id)
LEFT JOIN (SELECT utility_id, project_id, ingestion_date AS installed_on
           FROM ({{silver_install_der}}))
    USING (utility_id, project_id)
WHERE trim(project_id, ' ') <> '' AND conflict IS NOT NULL

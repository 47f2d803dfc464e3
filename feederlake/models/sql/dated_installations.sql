-- The rated installed projects, each with the month in which it was first delivered.
SELECT utility_id, circuit_id, nameplate_rating_mw AS mw, first_seen
FROM ({{silver_install_der}})
JOIN (
    SELECT utility_id, project_id, date_trunc('month', min(ingestion_date))::DATE AS first_seen
    FROM ({{installed_rows}})
    GROUP BY utility_id, project_id
) USING (utility_id, project_id)
WHERE isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0

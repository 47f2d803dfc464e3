WITH newest AS (
    SELECT der_status, projectid AS project_id, nameplaterating AS nameplate_rating_mw,
           list_sum(list_filter({{technology_figures}}, lambda mw: isfinite(mw))) AS breakdown_mw
    FROM (
        SELECT *, 'INSTALLED' AS der_status FROM utility1_install_der
        UNION ALL BY NAME
        SELECT *, 'PLANNED' AS der_status FROM utility1_planned_der
    )
    WHERE trim(projectid, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY der_status, projectid
        ORDER BY ingestion_date DESC, ingestion_timestamp DESC, record_id DESC) = 1
)
SELECT *, round(breakdown_mw - nameplate_rating_mw, 6) AS difference_mw
FROM newest
WHERE isfinite(nameplate_rating_mw) AND abs(difference_mw) > 0.001

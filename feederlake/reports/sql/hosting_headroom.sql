SELECT *, round(max_hosting_capacity_mw - installed_mw - planned_mw, 6) AS headroom_mw,
       CASE WHEN round(max_hosting_capacity_mw - installed_mw, 6) < 0 THEN 'EXCEEDED'
            WHEN headroom_mw < 0 THEN 'OVERSUBSCRIBED'
            WHEN headroom_mw = 0 THEN 'FULL'
            ELSE 'AVAILABLE' END AS assessment
FROM (
    SELECT utility_id, circuit_id, max_hosting_capacity_mw,
           coalesce(installed_mw, 0) AS installed_mw, coalesce(planned_mw, 0) AS planned_mw
    FROM ({{silver_circuits_scd}})
    LEFT JOIN ({{planned_vs_installed}}) USING (utility_id, circuit_id)
    WHERE isfinite(max_hosting_capacity_mw)
)

WITH stored AS MATERIALIZED ({{silver_circuits_scd}}),
     delivered AS MATERIALIZED ({{csv_rows}})
SELECT * FROM (
    {{updated_layers}}
    SELECT utility_id, circuit_id, capacity AS max_hosting_capacity_mw,
           if(isfinite(capacity) AND capacity > 0, built / capacity, NULL) AS penetration,
           installed AS installed_mw, planned AS planned_mw, planned_ratio,
           if(isfinite(capacity), round(capacity - installed - planned, 6), NULL) AS headroom_mw,
           CASE WHEN NOT isfinite(capacity) THEN NULL
                WHEN round(capacity - installed, 6) < 0 THEN 'EXCEEDED'
                WHEN headroom_mw < 0 THEN 'OVERSUBSCRIBED'
                WHEN headroom_mw = 0 THEN 'FULL'
                ELSE 'AVAILABLE' END AS assessment,
           utilization_pct
    FROM (
        SELECT *, max_hosting_capacity_mw AS capacity, coalesce(built_mw, 0) AS built,
               coalesce(installed_mw, 0) AS installed, coalesce(planned_mw, 0) AS planned
        FROM current_circuits
        LEFT JOIN ({{planned_vs_installed}}) USING (utility_id, circuit_id)
        LEFT JOIN (
            SELECT utility_id, circuit_id, sum(nameplate_rating_mw) AS built_mw
            FROM ({{silver_install_der}})
            WHERE isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0
            GROUP BY ALL
        ) USING (utility_id, circuit_id)
        LEFT JOIN (
            SELECT source_system[-1] AS utility_id, circuit_id, utilization_pct
            FROM ({{circuit_utilization}})
        ) USING (utility_id, circuit_id)
    )
)

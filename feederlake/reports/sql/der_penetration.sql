SELECT utility_id, circuit_id, max_hosting_capacity_mw, count(rating) AS project_count,
       coalesce(sum(rating), 0) AS installed_mw,
       if(isfinite(max_hosting_capacity_mw) AND max_hosting_capacity_mw > 0,
          installed_mw / max_hosting_capacity_mw, NULL) AS penetration
FROM ({{silver_circuits_scd}})
LEFT JOIN (
    SELECT utility_id, circuit_id, nameplate_rating_mw AS rating
    FROM ({{silver_install_der}})
    WHERE isfinite(rating) AND rating > 0
) USING (utility_id, circuit_id)
GROUP BY utility_id, circuit_id, max_hosting_capacity_mw

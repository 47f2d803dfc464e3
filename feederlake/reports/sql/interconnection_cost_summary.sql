SELECT utility_id,
       CASE WHEN rating <= 0.05 THEN 'small' WHEN rating <= 1 THEN 'medium' ELSE 'large' END
           AS size_band,
       count(*) AS project_count, sum(cost) AS total_cost, sum(cost) / sum(rating) AS cost_per_mw,
       median(cost) AS median_cost, count(*) FILTER (estimate > 0) AS estimated_count,
       sum(cost) FILTER (estimate > 0) / sum(estimate) FILTER (estimate > 0) AS cost_to_estimate
FROM (
    SELECT utility_id, nameplate_rating_mw AS rating, interconnection_cost AS cost,
           if(isfinite(cesir_estimate), cesir_estimate, 0)
               + if(isfinite(system_upgrade_estimate), system_upgrade_estimate, 0) AS estimate
    FROM ({{silver_install_der}})
)
WHERE isfinite(rating) AND rating > 0 AND isfinite(cost) AND cost > 0
GROUP BY ALL

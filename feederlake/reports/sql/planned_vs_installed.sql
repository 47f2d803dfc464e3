SELECT utility_id, circuit_id,
       count(*) FILTER (der_status = 'INSTALLED') AS installed_count,
       coalesce(sum(nameplate_rating_mw) FILTER (der_status = 'INSTALLED'), 0) AS installed_mw,
       count(*) FILTER (der_status = 'PLANNED') AS planned_count,
       coalesce(sum(nameplate_rating_mw) FILTER (der_status = 'PLANNED'), 0) AS planned_mw,
       planned_mw / nullif(installed_mw, 0) AS planned_ratio
FROM ({{rated_projects}})
WHERE trim(circuit_id, ' ') <> '' AND status NOT IN ('CANCELLED', 'WITHDRAWN')
GROUP BY utility_id, circuit_id

WITH RECURSIVE projects AS (
    SELECT *, nameplate_rating_mw::VARCHAR::DECIMAL(37, 6) AS amount
    FROM ({{rated_projects}})
    WHERE utility_id = '2' AND trim(project_id, ' ') <> ''
), requests AS (
    SELECT *, row_number() OVER (PARTITION BY circuit_id
                                 ORDER BY queue_position NULLS LAST, project_id) AS place
    FROM projects
    WHERE der_status = 'PLANNED' AND status NOT IN ('CANCELLED', 'WITHDRAWN')
), served(project_id, circuit_id, queue_rank, requested, granted, remaining) AS (
    SELECT NULL::VARCHAR, circuit_id, 0::BIGINT, NULL::DECIMAL(37, 6), NULL::BOOLEAN,
           greatest(max_hosting_capacity_mw::VARCHAR::DECIMAL(37, 6) - coalesce(sum(amount), 0), 0)
    FROM ({{silver_circuits_scd}})
    LEFT JOIN (FROM projects WHERE der_status = 'INSTALLED') USING (utility_id, circuit_id)
    WHERE utility_id = '2' AND isfinite(max_hosting_capacity_mw)
    GROUP BY circuit_id, max_hosting_capacity_mw
    UNION ALL
    SELECT r.project_id, r.circuit_id, place, amount, amount <= remaining,
           if(amount <= remaining, remaining - amount, remaining)
    FROM served AS s JOIN requests AS r ON r.circuit_id = s.circuit_id AND place = queue_rank + 1
)
SELECT project_id, circuit_id, queue_rank, requested::DOUBLE AS requested_mw, granted,
       remaining::DOUBLE AS remaining_mw
FROM served
WHERE queue_rank > 0

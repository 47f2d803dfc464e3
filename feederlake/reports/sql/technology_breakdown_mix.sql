WITH components AS (
    SELECT der_status, technology, (technology_breakdown_json ->> technology)::DOUBLE AS mw,
           count(*) OVER (PARTITION BY project_id) AS parts
    FROM (
        SELECT *, unnest(json_keys(technology_breakdown_json)) AS technology
        FROM ({{gold_circuit_der}})
        WHERE utility_id = '1'
    )
    WHERE isfinite(mw) AND mw > 0
)
SELECT der_status, technology, count(*) AS project_count,
       count(*) FILTER (parts > 1) AS hybrid_count, sum(mw) AS capacity_mw,
       sum(mw) / sum(sum(mw)) OVER (PARTITION BY der_status) AS capacity_share
FROM components
GROUP BY der_status, technology

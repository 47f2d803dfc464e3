SELECT circuit_id, sum(kw) AS total_planned_capacity_kw, count(*) AS project_count
FROM ({{active_plans}})
GROUP BY ALL

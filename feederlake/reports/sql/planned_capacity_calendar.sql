SELECT utility_id, der_category,
       date_trunc('quarter', planned_installation_date)::DATE AS due_quarter,
       count(*) AS project_count, sum(nameplate_rating_mw) AS planned_mw,
       coalesce(sum(nameplate_rating_mw) FILTER (planned_installation_date <= DATE '2026-05-25'), 0)
           AS overdue_mw
FROM ({{waiting_projects}})
GROUP BY ALL

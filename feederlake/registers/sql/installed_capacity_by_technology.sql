SELECT technology AS technology_type, sum(kw) AS total_capacity_kw, avg(kw) AS avg_capacity_kw,
       count(*) AS installation_count
FROM ({{current_installations}})
GROUP BY technology

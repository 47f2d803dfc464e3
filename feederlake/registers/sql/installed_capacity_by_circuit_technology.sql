SELECT circuit_id, technology AS technology_type, count(*) AS installation_count,
       sum(kw) AS total_capacity_kw,
       sum(kw) / sum(sum(kw)) OVER (PARTITION BY circuit_id) AS circuit_share
FROM ({{current_installations}})
WHERE trim(circuit_id, ' ') <> '' AND kw IS NOT NULL
GROUP BY circuit_id, technology

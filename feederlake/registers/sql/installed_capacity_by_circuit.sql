SELECT circuit_id, sum(kw) AS total_installed_capacity_kw, count(*) AS installation_count
FROM ({{current_installations}})
WHERE trim(circuit_id, ' ') <> ''
GROUP BY ALL

SELECT utility_id, circuit_id, count(*) AS installed_der_count,
       round(coalesce(sum(nameplate_rating_mw)
           FILTER (isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0), 0), 6)
           AS installed_mw
FROM ({{silver_install_der}})
WHERE trim(circuit_id, ' ') <> ''
GROUP BY ALL

WITH ids AS (
    SELECT *, upper(ltrim(regexp_replace(circuit_id, '[ \t\xA0]', '', 'g'), '0')) AS loose_id
    FROM (
        SELECT utility_id, circuit_id, true AS is_circuit FROM ({{silver_circuits_scd}})
        UNION ALL BY NAME
        SELECT utility_id, circuit_id, false AS is_circuit, count(*) AS project_count,
               coalesce(sum(nameplate_rating_mw)
                   FILTER (isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0), 0)
                   AS capacity_mw
        FROM ({{gold_circuit_der}})
        GROUP BY utility_id, circuit_id
    )
)
SELECT utility_id, named.circuit_id, min(known.circuit_id) AS suggested_id,
       count(*) AS candidate_count, named.project_count, named.capacity_mw
FROM ids AS named JOIN ids AS known USING (utility_id, loose_id)
WHERE known.is_circuit AND NOT named.is_circuit AND loose_id <> ''
GROUP BY ALL
HAVING NOT bool_or(known.circuit_id = named.circuit_id)

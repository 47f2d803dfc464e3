SELECT utility_id, circuit_id, project_id,
       row_number() OVER (
           PARTITION BY utility_id, circuit_id
           ORDER BY if(isfinite(nameplate_rating_mw), nameplate_rating_mw, NULL) DESC NULLS LAST,
                    project_id NULLS LAST) AS size_rank,
       der_status, der_category, nameplate_rating_mw, voltage_kv, max_hosting_capacity_mw
FROM ({{gold_circuit_der}}) JOIN ({{silver_circuits_scd}}) USING (utility_id, circuit_id)

SELECT utility_id, expectation,
       if(expectation = 'valid_capacity', count(max_hosting_capacity_mw), count(circuit_id))
           AS passed_rows,
       count(circuit_id) - passed_rows AS failed_rows
FROM (VALUES ('1', 'valid_circuit_id'), ('1', 'valid_capacity'),
             ('2', 'valid_circuit_id'), ('2', 'valid_capacity')) AS rules(utility_id, expectation)
LEFT JOIN ({{circuit_candidates}}) USING (utility_id)
GROUP BY utility_id, expectation

-- The gold circuits from the rows loaded by the day in a table named as_of.
WITH utility1_circuits AS (FROM utility1_circuits WHERE ingestion_date <= (FROM as_of)),
     utility2_circuits AS (FROM utility2_circuits WHERE ingestion_date <= (FROM as_of)),
     utility1_install_der AS (FROM utility1_install_der WHERE ingestion_date <= (FROM as_of)),
     utility2_install_der AS (FROM utility2_install_der WHERE ingestion_date <= (FROM as_of)),
     utility1_planned_der AS (FROM utility1_planned_der WHERE ingestion_date <= (FROM as_of)),
     utility2_planned_der AS (FROM utility2_planned_der WHERE ingestion_date <= (FROM as_of))
SELECT (FROM as_of) AS as_of_date, utility_id, circuit_id, max_hosting_capacity_mw, num_segments,
       ingestion_date, installed_der_count, planned_der_count
FROM ({{gold_circuit}})

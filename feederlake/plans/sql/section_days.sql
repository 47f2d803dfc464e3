-- The newest row of each line section on each day that it was delivered.
SELECT *, trim(nyhcpv_csv_nfeeder, ' ') AS circuit_id, trim(nyhcpv_csv_nsection, ' ') AS section_id
FROM utility1_circuits
WHERE circuit_id <> '' AND section_id <> ''
QUALIFY row_number() OVER (PARTITION BY circuit_id, section_id, ingestion_date
                           ORDER BY ingestion_timestamp DESC, record_id DESC) = 1

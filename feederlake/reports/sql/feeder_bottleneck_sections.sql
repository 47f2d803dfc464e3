SELECT circuit_id,
       (row_number() OVER (PARTITION BY circuit_id ORDER BY nyhcpv_csv_nmaxhc, section_id))::INTEGER
           AS bottleneck_rank,
       section_id, nyhcpv_csv_nmaxhc AS hosting_capacity_mw, shape_length, ingestion_date
FROM (
    SELECT * FROM ({{section_days}})
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY circuit_id)
)
WHERE isfinite(nyhcpv_csv_nmaxhc) AND nyhcpv_csv_nmaxhc >= 0
QUALIFY bottleneck_rank <= 3

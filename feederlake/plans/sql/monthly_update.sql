WITH stored AS MATERIALIZED ({{silver_circuits_scd}}),
     delivered AS MATERIALIZED ({{csv_rows}})
SELECT * FROM (
    {{updated_layers}}
    {{counted_circuits}}
)

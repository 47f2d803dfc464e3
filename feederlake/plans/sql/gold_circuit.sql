WITH current_circuits AS ({{silver_circuits_scd}})
{{counted_circuits}}

WITH early AS (FROM landing_files WHERE arrived_at < '2026-07-01 02:00'),
     late AS (FROM landing_files WHERE arrived_at >= '2026-07-01 02:00'),
types AS (
    SELECT utility, feed, column_name, arg_min(inferred_type, run) AS stored_type
    FROM (
        (WITH landing_files AS (FROM early) SELECT *, 1 AS run FROM ({{bronze_infer_extra_types}}))
        UNION ALL
        (WITH landing_files AS (FROM late) SELECT *, 2 AS run FROM ({{bronze_infer_extra_types}}))
    )
    GROUP BY ALL
)
SELECT file_id, column_name, stored_type,
       if(stored_type = 'bigint', as_bigint, NULL) AS bigint_value,
       if(stored_type = 'double' AND isfinite(as_double), as_double, NULL) AS double_value,
       if(stored_type = 'date' AND length(bare) = 10, as_timestamp::DATE, NULL) AS date_value,
       if(stored_type = 'boolean' AND upper(bare) IN ('TRUE', 'FALSE'), upper(bare) = 'TRUE', NULL)
           AS boolean_value,
       if(stored_type = 'string', cell, NULL) AS string_value,
       if(concat(bigint_value, double_value, date_value, boolean_value, string_value) = '',
          cell, NULL) AS rescued_text
FROM ({{csv_cells}}) JOIN types USING (utility, feed, column_name)
WHERE bare <> ''

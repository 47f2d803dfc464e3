WITH declared AS ({{declared_columns}}),
extra AS (
    SELECT utility, feed, column_name, count(*) AS file_count
    FROM (SELECT utility, feed, unnest(list_distinct(header)) AS column_name FROM ({{csv_files}}))
    SEMI JOIN declared AS folders USING (utility, feed)
    ANTI JOIN declared USING (utility, feed, column_name)
    WHERE column_name <> ''
    GROUP BY ALL
)
SELECT utility, feed, column_name,
       CASE count(bare)
           WHEN 0 THEN 'string'
           WHEN count(as_bigint) THEN 'bigint'
           WHEN count(*) FILTER (isfinite(as_double)) THEN 'double'
           WHEN count(as_timestamp) FILTER (length(bare) = 10) THEN 'date'
           WHEN count(*) FILTER (upper(bare) IN ('TRUE', 'FALSE')) THEN 'boolean'
           ELSE 'string' END AS inferred_type,
       file_count, count(bare) AS value_count
FROM extra LEFT JOIN (FROM ({{csv_cells}}) WHERE bare <> '') USING (utility, feed, column_name)
GROUP BY utility, feed, column_name, file_count

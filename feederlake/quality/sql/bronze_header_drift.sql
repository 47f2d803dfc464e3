SELECT file_id,
       coalesce(array_to_string(list_sort(
           list_filter(declared, lambda name: name NOT IN header)), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
           list_filter(header, lambda name: name <> '' AND name NOT IN declared))), ','), '')
           AS extra_columns,
       places <> list_sort(places) AS reordered,
       len(records) AS record_count,
       len(list_filter(records, lambda cells: len(cells) < len(header))) AS short_records,
       len(list_filter(records, lambda cells: len(cells) > len(header))) AS long_records
FROM (
    SELECT *, [list_position(header, name) FOR name IN declared IF name IN header] AS places
    FROM ({{csv_files}})
    JOIN (
        SELECT utility, feed, list(column_name ORDER BY place) AS declared
        FROM ({{declared_columns}}) GROUP BY ALL
    ) USING (utility, feed)
)

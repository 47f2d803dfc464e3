SELECT file_id, column_name, cell AS raw_text,
       if(column_type = 'INTEGER', 'int', lower(column_type)) AS declared_type,
       count(*) AS cell_count
FROM ({{csv_cells}}) JOIN ({{declared_columns}}) USING (utility, feed, column_name)
WHERE bare <> '' AND CASE column_type WHEN 'INTEGER' THEN as_int IS NULL
                                      WHEN 'DOUBLE' THEN as_double IS NULL
                                      WHEN 'TIMESTAMP' THEN as_timestamp IS NULL END
GROUP BY ALL

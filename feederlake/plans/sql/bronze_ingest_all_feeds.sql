SELECT file_id, if(declared, 'LOADED', 'SKIPPED') AS status,
       if(declared, utility || '_' || feed, NULL) AS bronze_table,
       if(declared, right(utility, 1), NULL) AS utility_id,
       if(declared, feed, NULL) AS data_type,
       if(declared, len(records), 0) AS rows_loaded
FROM (
    SELECT *, utility IN ('utility1', 'utility2')
              AND feed IN ('circuits', 'install_der', 'planned_der') AS declared
    FROM ({{csv_files}})
)

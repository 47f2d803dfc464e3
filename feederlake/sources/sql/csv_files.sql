-- Every delivered file as its header names and its records, each a list of cells.
SELECT file_id, utility, feed, file_name, arrived_at,
       coalesce(list_transform(parsed[1], lambda name: lower(trim(name, ' '))), []) AS header,
       parsed[2:] AS records
FROM (
    SELECT *, list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$'),
            lambda line: trim(line, ' ') <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))) AS parsed
    FROM landing_files
)

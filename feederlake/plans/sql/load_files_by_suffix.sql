WITH objects AS (
    SELECT file_id, unnest(json_extract(if(json_valid(content), content, '[]'), '$[*]')) AS entry
    FROM landing_files
    WHERE utility = 'shared' AND feed = 'installations' AND lower(file_name) LIKE '%.json'
)
SELECT file_id, 'csv' AS file_format,
       cells['installation_id'] AS installation_id, cells['circuit_id'] AS circuit_id,
       cells['technology_type'] AS technology_type, cells['capacity_kw'] AS capacity_kw,
       cells['commission_date'] AS commission_date, cells['location'] AS location
FROM ({{csv_rows}})
WHERE folder = 'shared/installations' AND lower(source_file) LIKE '%.csv'
UNION ALL
SELECT file_id, 'json', entry ->> 'installation_id', entry ->> 'circuit_id',
       entry ->> 'technology_type', entry ->> 'capacity_kw', entry ->> 'commission_date',
       entry ->> 'location'
FROM objects
QUALIFY bool_and(json_type(entry) = 'OBJECT') OVER (PARTITION BY file_id)

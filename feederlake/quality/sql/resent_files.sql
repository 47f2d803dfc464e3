SELECT file_id, utility, feed, first_value(file_id) OVER copies AS original_file_id,
       arrived_at::DATE = (first_value(arrived_at) OVER copies)::DATE AS same_day
FROM landing_files
WHERE content <> ''
WINDOW copies AS (PARTITION BY utility, feed, content ORDER BY arrived_at, file_id)
QUALIFY file_id <> original_file_id

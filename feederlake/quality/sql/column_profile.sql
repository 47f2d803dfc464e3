-- The monthly profile of the source columns of a table named feed. The values are compared as
-- text with a leading mark, so that null can be told from empty text.
SELECT column_name, date_trunc('month', ingestion_date)::DATE AS load_month,
       count(*) AS row_count, count(*) FILTER (marked = '') AS null_count,
       count(*) FILTER (rtrim(marked, ' ') = '=') AS empty_count,
       count(DISTINCT nullif(marked, '')) AS distinct_count
FROM (
    UNPIVOT (
        SELECT ingestion_date, coalesce('=' || [
            if(typeof(cell) = 'DOUBLE' AND cell::VARCHAR = '-0.0', '0.0', cell::VARCHAR)
            FOR cell IN [COLUMNS(* EXCLUDE (record_id, ingestion_timestamp, ingestion_date))]
        ][1], '')
        FROM feed
    ) ON COLUMNS(* EXCLUDE (ingestion_date)) INTO NAME column_name VALUE marked
)
GROUP BY ALL

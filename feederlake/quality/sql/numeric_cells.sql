-- One row per non-null value in the double columns of a table named feed.
UNPIVOT (
    SELECT ingestion_date, [
        if(typeof(cell) = 'DOUBLE', TRY_CAST(cell::VARCHAR AS DOUBLE), NULL)
        FOR cell IN [COLUMNS(* EXCLUDE (record_id, ingestion_timestamp, ingestion_date))]
    ][1]
    FROM feed
) ON COLUMNS(* EXCLUDE (ingestion_date)) INTO NAME column_name VALUE number

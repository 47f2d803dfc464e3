-- Every delivered cell under the first header name of its kind, and what it can be read as.
SELECT file_id, utility, feed, file_name, arrived_at, line_no, column_name,
       nullif(record[list_position(header, column_name)], '') AS cell,
       trim(cell, ' ') AS bare,
       try_cast(regexp_extract(bare, '^[+-]?\d+$') AS BIGINT) AS as_bigint,
       try_cast(as_bigint AS INTEGER) AS as_int,
       nullif(nullif(
           try_cast(regexp_extract(bare, '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$')
                    AS DOUBLE),
           'inf'::DOUBLE), '-inf'::DOUBLE) AS as_double,
       try_cast(regexp_extract(bare, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$')
                AS TIMESTAMP) AS as_timestamp
FROM (
    SELECT *, unnest(list_distinct(header)) AS column_name
    FROM (
        SELECT * EXCLUDE (records), unnest(records) AS record,
               generate_subscripts(records, 1) AS line_no
        FROM ({{csv_files}})
    )
)

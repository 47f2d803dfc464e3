-- A table named readings, with its measures as finite numbers or null.
SELECT COLUMNS('^.*_(?:id|timestamp)$'),
       [number FOR number
        IN [try_cast(regexp_extract(COLUMNS('^.*_(?:kv|km|mva)$'), {{decimal_pattern}}) AS DOUBLE)]
        IF isfinite(number)][1]
FROM readings

-- A table named entries, with a standard technology, a positive or null kw and a parsed day.
SELECT *, {{standard_technology}} AS technology,
       try_cast(regexp_extract(capacity_kw, {{decimal_pattern}}) AS DOUBLE) AS number,
       if(isfinite(number) AND number > 0, number, NULL) AS kw,
       try_cast(regexp_extract(COLUMNS('commission_date$'), '^\d{4}-\d\d-\d\d$') AS DATE) AS day
FROM entries

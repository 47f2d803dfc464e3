WITH requests AS (
    SELECT *, date_trunc('month', requested_on)::DATE AS filed,
           date_trunc('month', closed_on)::DATE AS closed
    FROM ({{connection_requests}})
), months AS (
    SELECT utility_id, filed AS month FROM requests
    UNION
    SELECT utility_id, closed FROM requests WHERE closed IS NOT NULL
)
SELECT utility_id, month,
       count(*) FILTER (filed = month) AS requested_count,
       count(*) FILTER (closed = month AND connected_on IS NOT NULL) AS connected_count,
       count(*) FILTER (closed = month AND connected_on IS NULL) AS withdrawn_count,
       count(*) FILTER (is_open) AS open_count,
       round(coalesce(sum(rating_mw) FILTER (is_open AND is_rated), 0), 6) AS open_mw
FROM (
    SELECT *, filed <= month AND coalesce(closed > month, true) AS is_open
    FROM months JOIN requests USING (utility_id)
)
GROUP BY ALL

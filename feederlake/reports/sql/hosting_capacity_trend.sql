WITH days AS (
    SELECT *, date_trunc('month', ingestion_date)::DATE AS since FROM (
        SELECT '1' AS utility_id, trim(nyhcpv_csv_nfeeder, ' ') AS circuit_id, ingestion_date,
               max(nyhcpv_csv_fmaxhc) AS capacity
        FROM utility1_circuits WHERE isfinite(nyhcpv_csv_fmaxhc) GROUP BY ALL
        UNION ALL
        SELECT '2', trim(master_cdf, ' '), ingestion_date,
               last(feeder_max_hc ORDER BY ingestion_timestamp, record_id)
        FROM utility2_circuits WHERE isfinite(feeder_max_hc) GROUP BY ALL
    )
    WHERE circuit_id <> ''
), month_ends AS (
    SELECT *
    FROM (SELECT DISTINCT utility_id, since AS load_month FROM days) JOIN days USING (utility_id)
    WHERE since <= load_month
    QUALIFY row_number() OVER (PARTITION BY utility_id, load_month, circuit_id
                               ORDER BY ingestion_date DESC) = 1
)
SELECT utility_id, load_month, count(*) AS circuit_count,
       count(*) FILTER (since < load_month) AS carried_count, sum(capacity) AS total_hosting_mw
FROM month_ends
GROUP BY ALL

SELECT utility_id, size_band, count(*) AS connected_count,
       count(*) FILTER (connected_on <= promised_on) / count(*) AS on_time_share,
       median(connected_on - promised_on) AS median_delay_days
FROM ({{connection_requests}})
WHERE is_rated AND connected_on IS NOT NULL AND promised_on IS NOT NULL
GROUP BY ALL

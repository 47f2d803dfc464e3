-- The month of each utility's first installed rows, and that of its latest rows of any feed.
SELECT utility_id,
       date_trunc('month', min(ingestion_date) FILTER (feed = 'install_der'))::DATE AS first_month,
       date_trunc('month', max(ingestion_date))::DATE AS this_month
FROM ({{feed_rows}})
GROUP BY utility_id

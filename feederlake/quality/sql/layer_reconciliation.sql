WITH layers AS (
    SELECT 'bronze' AS layer, utility_id, feed, coalesce(trim(key_value, ' '), '') = '' AS blank
    FROM ({{feed_rows}})
    UNION ALL
    SELECT 'silver', utility_id, 'circuits', false FROM ({{silver_circuits_scd}})
    UNION ALL
    SELECT 'silver', utility_id, if(der_status = 'INSTALLED', 'install_der', 'planned_der'), false
    FROM ({{silver_projects}})
    UNION ALL
    SELECT 'gold', utility_id, 'circuits', false FROM ({{gold_circuit}})
    UNION ALL
    SELECT 'gold', utility_id, if(der_status = 'INSTALLED', 'install_der', 'planned_der'), false
    FROM ({{gold_circuit_der}})
)
SELECT utility_id, feed, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (blank) AS blank_key_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       count(*) FILTER (layer = 'gold') AS gold_rows,
       silver_rows / nullif(bronze_rows, 0) AS silver_share
FROM (VALUES ('1', 'circuits'), ('1', 'install_der'), ('1', 'planned_der'), ('2', 'circuits'),
             ('2', 'install_der'), ('2', 'planned_der')) AS feeds(utility_id, feed)
LEFT JOIN layers USING (utility_id, feed)
GROUP BY utility_id, feed

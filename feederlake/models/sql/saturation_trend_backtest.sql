WITH forecast AS (
    WITH utility1_circuits AS (FROM utility1_circuits WHERE ingestion_date < '2026-01-01'),
         utility2_circuits AS (FROM utility2_circuits WHERE ingestion_date < '2026-01-01'),
         utility1_install_der AS (FROM utility1_install_der WHERE ingestion_date < '2026-01-01'),
         utility2_install_der AS (FROM utility2_install_der WHERE ingestion_date < '2026-01-01'),
         utility1_planned_der AS (FROM utility1_planned_der WHERE ingestion_date < '2026-01-01'),
         utility2_planned_der AS (FROM utility2_planned_der WHERE ingestion_date < '2026-01-01')
    FROM ({{circuit_saturation_forecast}})
), gained AS (
    SELECT utility_id, circuit_id, sum(mw) AS mw
    FROM ({{dated_installations}})
    WHERE first_seen >= '2026-01-01'
    GROUP BY ALL
), scored AS (
    SELECT utility_id,
           (date_diff('month', DATE '2026-01-01', this_month) + 1)::INTEGER AS held_out_months,
           monthly_growth_mw * held_out_months AS predicted, coalesce(mw, 0) AS actual,
           avg(predicted) OVER (PARTITION BY utility_id) AS average
    FROM forecast
    JOIN ({{utility_calendars}}) USING (utility_id)
    LEFT JOIN gained USING (utility_id, circuit_id)
)
SELECT utility_id, held_out_months, count(*) AS circuit_count,
       sum(predicted) AS predicted_mw, sum(actual) AS actual_mw,
       sqrt(avg((predicted - actual) ** 2)) AS rmse_mw, sqrt(avg(actual ** 2)) AS no_growth_rmse_mw,
       sqrt(avg((average - actual) ** 2)) AS average_rmse_mw
FROM scored
WHERE held_out_months > 0
GROUP BY ALL

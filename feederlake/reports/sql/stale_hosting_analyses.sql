SELECT *, row_number() OVER (PARTITION BY utility_id ORDER BY waiting_mw DESC, circuit_id)
          AS study_rank
FROM (
    SELECT utility_id, circuit_id, hca_refresh_date,
           (DATE '2026-05-25' - hca_refresh_date)::INTEGER AS age_days,
           count(nameplate_rating_mw) AS waiting_count,
           round(coalesce(sum(nameplate_rating_mw), 0), 6) AS waiting_mw
    FROM ({{silver_circuits_scd}}) LEFT JOIN ({{waiting_projects}}) USING (utility_id, circuit_id)
    WHERE age_days IS NULL OR age_days > 365
    GROUP BY ALL
)

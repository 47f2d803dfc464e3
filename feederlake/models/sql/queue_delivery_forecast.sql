WITH waiting AS (
    SELECT *, least((start - requested_on) // 183, 6) AS age_band,
           connected_on < start + INTERVAL 1 YEAR AS built,
           promised_on < start + INTERVAL 1 YEAR AS promised
    FROM ({{connection_requests}}), (
        SELECT back, (DATE '2025-06-01' - to_months(back::INTEGER))::DATE AS start
        FROM unnest([0] || range(12, 49, 3)) AS starts(back)
    )
    WHERE is_rated AND requested_on < start
      AND coalesce(least(connected_on, withdrawn_on) >= start, true)
), utilities AS (
    SELECT utility_id, count(*) FILTER (built) / count(*) AS overall
    FROM waiting WHERE back > 0 GROUP BY ALL
), kinds AS (
    SELECT utility_id, size_band, age_band,
           (count(*) FILTER (built) + 20 * max(overall)) / (count(*) + 20) AS chance
    FROM waiting JOIN utilities USING (utility_id) WHERE back > 0 GROUP BY ALL
)
SELECT utility_id, circuit_id, count(*) AS open_count, sum(rating_mw) AS open_mw,
       coalesce(sum(rating_mw) FILTER (promised), 0) AS promised_mw,
       sum(rating_mw * coalesce(chance, overall)) AS expected_mw,
       coalesce(sum(rating_mw) FILTER (built), 0) AS connected_mw
FROM waiting
LEFT JOIN utilities USING (utility_id)
LEFT JOIN kinds USING (utility_id, size_band, age_band)
WHERE back = 0 AND trim(circuit_id, ' ') <> ''
GROUP BY ALL

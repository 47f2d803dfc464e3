WITH calendars AS ({{utility_calendars}}),
installed AS (
    SELECT *, if(first_seen > first_month, mw, NULL) AS new_mw,
           avg(new_mw) OVER (PARTITION BY utility_id) AS typical_mw
    FROM ({{dated_installations}}) JOIN calendars USING (utility_id)
), trends AS (
    SELECT utility_id, circuit_id, sum(mw) AS installed_mw,
           count(new_mw) / nullif(max(date_diff('month', first_month, this_month)), 0)
               * (sum(new_mw) + 50 * max(typical_mw)) / (count(new_mw) + 50) AS growth
    FROM installed
    GROUP BY utility_id, circuit_id
), build_rates AS (
    SELECT utility_id,
           (count(*) FILTER (status = 'COMPLETED') + 1)
               / (count(*) FILTER (status IN ('COMPLETED', 'CANCELLED', 'WITHDRAWN')) + 2) AS rate
    FROM (SELECT utility_id, upper(trim(project_status, ' ')) AS status
          FROM ({{silver_planned_der}}))
    GROUP BY utility_id
), queue AS (
    SELECT utility_id, circuit_id, months_ahead,
           sum(nameplate_rating_mw * rate)
               OVER (PARTITION BY utility_id, circuit_id ORDER BY months_ahead) AS expected
    FROM (
        SELECT *,
               greatest(coalesce(date_diff('month', this_month, planned_installation_date), 12), 1)
                  AS months_ahead
        FROM ({{waiting_projects}}) JOIN calendars USING (utility_id)
    ) JOIN build_rates USING (utility_id)
), circuits AS (
    SELECT utility_id, circuit_id, max_hosting_capacity_mw, this_month,
           round(max_hosting_capacity_mw - coalesce(installed_mw, 0), 6) AS headroom_mw,
           coalesce(growth, 0) AS monthly_growth_mw
    FROM ({{silver_circuits_scd}})
    JOIN calendars USING (utility_id)
    LEFT JOIN trends USING (utility_id, circuit_id)
    WHERE isfinite(max_hosting_capacity_mw)
), projected AS (
    SELECT circuits.*, coalesce(max(expected), 0) AS expected_queue_mw,
           min(months_ahead) FILTER (round(expected - headroom_mw, 9) >= 0) AS by_queue,
           ceil(round(headroom_mw / nullif(monthly_growth_mw, 0), 6)) AS by_trend
    FROM circuits LEFT JOIN queue USING (utility_id, circuit_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (this_month, by_queue, by_trend),
       if(headroom_mw <= 0, 0, least(
           if(by_trend <= date_diff('month', this_month, DATE '9999-12-31'), by_trend, NULL),
           by_queue))::INTEGER AS months_left,
       (this_month + to_months(months_left))::DATE AS saturation_month,
       CASE WHEN headroom_mw <= 0 THEN 'SATURATED'
            WHEN months_left = by_queue THEN 'QUEUE'
            WHEN months_left IS NOT NULL THEN 'TREND'
            ELSE 'NONE' END AS basis
FROM projected

SELECT *, sum(added_kw) OVER by_month AS cumulative_kw,
       sum(added_kw) OVER (by_month RANGE INTERVAL 11 MONTHS PRECEDING) AS trailing_year_kw
FROM (
    SELECT technology_type, date_trunc('month', commission_date)::DATE AS commission_month,
           count(*) AS installation_count, sum(capacity_kw) AS added_kw
    FROM ({{installations_validated}})
    GROUP BY ALL
)
WINDOW by_month AS (PARTITION BY technology_type ORDER BY commission_month)

SELECT *, capacity_mw / sum(capacity_mw) OVER (PARTITION BY utility_id, der_category)
          AS capacity_share
FROM (
    SELECT utility_id, der_category, {{standard_technology}} AS technology,
           count(*) AS project_count, sum(nameplate_rating_mw) AS capacity_mw
    FROM (SELECT *, project_type AS technology_type FROM ({{rated_projects}}))
    GROUP BY ALL
)

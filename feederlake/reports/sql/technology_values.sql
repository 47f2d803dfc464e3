SELECT technology_type AS raw_value, {{standard_technology}} AS standard_name,
       coalesce(standard_name IN ('Solar', 'Wind', 'Battery', 'Hydro', 'Other'), false) AS is_known,
       count(*) AS row_count, count(DISTINCT table_name)::INTEGER AS table_count
FROM (
    SELECT table_name, project_type AS technology_type FROM ({{project_rows}})
    UNION ALL
    SELECT 'planned_projects', technology_type FROM planned_projects
    UNION ALL
    SELECT 'installations', technology_type FROM installations
)
GROUP BY technology_type

SELECT table_name, rule.key AS rule_name, checked_rows, checked_rows - rule.value AS failed_rows,
       failed_rows / nullif(checked_rows, 0) AS failed_share
FROM (
    SELECT table_name, checked_rows, unnest(map_entries(passed)) AS rule
    FROM (
        (WITH readings AS (FROM circuit_loads)
         SELECT 'circuit_loads' AS table_name, count(*) AS checked_rows, MAP {
             'id_present': count(circuit_id),
             'voltage_positive': count(*) FILTER (voltage_kv > 0),
             'capacity_positive': count(*) FILTER (total_capacity_mva > 0),
             'utilization_in_range':
                 count(*) FILTER (avg_load_mva / nullif(total_capacity_mva, 0) BETWEEN 0 AND 1)
         } AS passed FROM ({{parsed_readings}}))
        UNION ALL
        (WITH entries AS (FROM planned_projects)
         SELECT 'planned_projects', count(*), MAP {
             'id_present': count(project_id),
             'capacity_positive': count(kw),
             'status_allowed': count(*) FILTER (project_status IN ('Planned', 'Approved')),
             'date_valid': count(day)
         } FROM ({{parsed_entries}}))
        UNION ALL
        (WITH entries AS (FROM installations)
         SELECT 'installations', count(*), MAP {
             'id_present': count(installation_id),
             'capacity_positive': count(kw),
             'date_valid': count(day),
             'location_present': count(location)
         } FROM ({{parsed_entries}}))
    )
)

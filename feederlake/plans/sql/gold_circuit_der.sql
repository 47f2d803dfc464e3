SELECT project_id, project_type, nameplate_rating_mw, circuit_id, utility_id, data_source,
       ingestion_date, interconnection_cost, cesir_estimate, system_upgrade_estimate,
       service_address, technology_breakdown_json, data_quality_flag, project_status,
       planned_installation_date, completion_date, queue_position, inverter_nameplate_rating_mw,
       total_mw_for_substation, status_rationale, der_status,
       CASE WHEN der_status = 'INSTALLED' THEN 'OPERATIONAL'
            WHEN project_status IN ('APPROVED', 'IN_PROGRESS') THEN 'PIPELINE'
            ELSE 'FUTURE' END AS der_category,
       nameplate_rating_mw AS total_capacity_mw
FROM ({{silver_projects}})
QUALIFY row_number() OVER (PARTITION BY utility_id, project_id
                           ORDER BY ingestion_date DESC, der_status) = 1

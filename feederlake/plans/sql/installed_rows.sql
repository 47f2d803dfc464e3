-- Every delivered row of the installed projects, in the common model.
SELECT projectid AS project_id, projecttype AS project_type,
       nameplaterating AS nameplate_rating_mw, projectcircuitid AS circuit_id,
       coalesce(totalchargescesir, 0) + coalesce(totalchargesconstruction, 0)
           AS interconnection_cost,
       cesir_est AS cesir_estimate, systemupgrade_est AS system_upgrade_estimate,
       NULL::VARCHAR AS service_address, hybrid AS is_hybrid,
       {{technology_json}} AS technology_breakdown_json,
       'Utility 1' AS data_source, '1' AS utility_id, ingestion_date, ingestion_timestamp, record_id
FROM utility1_install_der
UNION ALL
SELECT der_id, der_type, der_nameplate_rating, der_interconnection_location, interconnection_cost,
       NULL, NULL, service_street_address, NULL, NULL,
       'Utility 2', '2', ingestion_date, ingestion_timestamp, record_id
FROM utility2_install_der

-- Every delivered row of the planned projects, in the common model.
SELECT projectid AS project_id, projecttype AS project_type,
       nameplaterating AS nameplate_rating_mw, projectcircuitid AS circuit_id,
       projectstatus AS project_status,
       try_strptime(
           concat_ws('-', promised.y, coalesce(nullif(promised.m, ''), '1'),
                     coalesce(nullif(promised.d, ''), '1')),
           '%Y-%m-%d')::DATE AS planned_installation_date,
       completiondate AS completion_date, hybrid AS is_hybrid,
       {{technology_json}} AS technology_breakdown_json,
       NULL::TIMESTAMP AS queue_position, NULL::DOUBLE AS inverter_nameplate_rating_mw,
       NULL::DOUBLE AS total_mw_for_substation, NULL::VARCHAR AS status_rationale,
       'Utility 1' AS data_source, '1' AS utility_id, ingestion_date, ingestion_timestamp, record_id
FROM (
    SELECT *, regexp_extract(trim(inservicedate, ' '),
                             '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?$',
                             ['y', 'm', 'd']) AS promised
    FROM utility1_planned_der
)
UNION ALL
SELECT interconnection_queue_request_id, der_type, der_nameplate_rating,
       der_interconnection_location, der_status,
       try_strptime(regexp_extract(planned_installation_date, '^\d\d/\d\d/\d{4}$'),
                    '%m/%d/%Y')::DATE,
       NULL, NULL, NULL,
       try_strptime(regexp_extract(interconnection_queue_position, '^\d\d/\d\d/\d{4} \d\d:\d\d$'),
                    '%m/%d/%Y %H:%M'),
       inverter_nameplate_rating, total_mw_for_substation, der_status_rationale,
       'Utility 2', '2', ingestion_date, ingestion_timestamp, record_id
FROM utility2_planned_der

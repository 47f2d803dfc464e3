SELECT source_file, der_id, service_street_address, der_type, der_nameplate_rating,
       der_interconnection_location, interconnection_cost, meter_count,
       cells['installer_name'] AS installer_name
FROM ({{csv_rows}})
WHERE folder = 'utility2/install_der'

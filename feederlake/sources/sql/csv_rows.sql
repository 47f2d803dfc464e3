-- Every delivered record with the typed columns of all feeds. At equal times its record_id sorts
-- after those of the loaded tables, by file and line.
WITH records AS (
    SELECT file_id, utility || '/' || feed AS folder, file_name, arrived_at, line_no,
           map(list(column_name), list(cell)) AS t,
           map(list(column_name), list(as_bigint)) AS i,
           map(list(column_name), list(as_double)) AS d,
           map(list(column_name), list(as_timestamp)) AS ts
    FROM ({{csv_cells}})
    GROUP BY ALL
)
SELECT folder, file_id, file_name AS source_file, t AS cells,
       arrived_at AS ingestion_timestamp, arrived_at::DATE AS ingestion_date,
       (1::HUGEINT << 100) + file_id::HUGEINT * (1::HUGEINT << 32) + line_no AS record_id,
       row_num: try_cast(i['row_num'] AS INTEGER),
       circuits_phase3_circuit: t['circuits_phase3_circuit'],
       circuits_phase3_numphases: try_cast(i['circuits_phase3_numphases'] AS INTEGER),
       circuits_phase3_overunder: t['circuits_phase3_overunder'],
       circuits_phase3_phase: t['circuits_phase3_phase'],
       nyhcpv_csv_nsection: t['nyhcpv_csv_nsection'],
       nyhcpv_csv_nfeeder: t['nyhcpv_csv_nfeeder'],
       nyhcpv_csv_nvoltage: d['nyhcpv_csv_nvoltage'],
       nyhcpv_csv_nmaxhc: d['nyhcpv_csv_nmaxhc'],
       nyhcpv_csv_nmapcolor: t['nyhcpv_csv_nmapcolor'],
       nyhcpv_csv_ffeeder: t['nyhcpv_csv_ffeeder'],
       nyhcpv_csv_fvoltage: d['nyhcpv_csv_fvoltage'],
       nyhcpv_csv_fmaxhc: d['nyhcpv_csv_fmaxhc'],
       nyhcpv_csv_fminhc: d['nyhcpv_csv_fminhc'],
       nyhcpv_csv_fhcadate: ts['nyhcpv_csv_fhcadate'],
       nyhcpv_csv_fnotes: t['nyhcpv_csv_fnotes'],
       shape_length: d['shape_length'],
       master_cdf: t['master_cdf'],
       feeder_voltage: d['feeder_voltage'],
       feeder_max_hc: d['feeder_max_hc'],
       feeder_min_hc: d['feeder_min_hc'],
       hca_refresh_date: t['hca_refresh_date'],
       projectid: t['projectid'],
       projecttype: t['projecttype'],
       nameplaterating: d['nameplaterating'],
       totalchargescesir: d['totalchargescesir'],
       totalchargesconstruction: d['totalchargesconstruction'],
       cesir_est: d['cesir_est'],
       systemupgrade_est: d['systemupgrade_est'],
       projectcircuitid: t['projectcircuitid'],
       hybrid: t['hybrid'],
       solarpv: d['solarpv'],
       energystoragesystem: d['energystoragesystem'],
       wind: d['wind'],
       microturbine: d['microturbine'],
       synchronousgenerator: d['synchronousgenerator'],
       inductiongenerator: d['inductiongenerator'],
       farmwaste: d['farmwaste'],
       fuelcell: d['fuelcell'],
       combinedheatandpower: d['combinedheatandpower'],
       gasturbine: d['gasturbine'],
       hydro: d['hydro'],
       internalcombustionengine: d['internalcombustionengine'],
       steamturbine: d['steamturbine'],
       other: d['other'],
       inservicedate: t['inservicedate'],
       projectstatus: t['projectstatus'],
       completiondate: t['completiondate'],
       der_id: t['der_id'],
       service_street_address: t['service_street_address'],
       der_type: t['der_type'],
       der_nameplate_rating: d['der_nameplate_rating'],
       der_interconnection_location: t['der_interconnection_location'],
       interconnection_cost: d['interconnection_cost'],
       inverter_nameplate_rating: d['inverter_nameplate_rating'],
       planned_installation_date: t['planned_installation_date'],
       der_status: t['der_status'],
       der_status_rationale: t['der_status_rationale'],
       total_mw_for_substation: d['total_mw_for_substation'],
       interconnection_queue_request_id: t['interconnection_queue_request_id'],
       interconnection_queue_position: t['interconnection_queue_position'],
       meter_count: i['meter_count'],
       nominal_kv: d['nominal_kv'],
       hosting_mw: d['hosting_mw'],
       size_kw: d['size_kw']
FROM records

-- Each circuit's state on each day that it was delivered, before the expectations.
WITH sections AS (
    SELECT *, trim(nyhcpv_csv_nfeeder, ' ') AS circuit_id FROM utility1_circuits
), stamped AS (
    SELECT *, trim(master_cdf, ' ') AS circuit_id, regexp_extract(
        hca_refresh_date,
        '^(\d{4}/\d\d/\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:Z|([+-])(\d\d)([0-5]\d)?)$',
        ['clock', 'sign', 'hours', 'minutes']) AS stamp
    FROM utility2_circuits
), analysed AS (
    SELECT *, if(stamp.sign = '-', -1, 1) * (60 * coalesce(try_cast(stamp.hours AS INTEGER), 0)
        + coalesce(try_cast(stamp.minutes AS INTEGER), 0)) AS offset_minutes
    FROM stamped
)
SELECT circuit_id, '1' AS utility_id,
       max(nyhcpv_csv_fvoltage) AS voltage_kv,
       max(nyhcpv_csv_fmaxhc) AS max_hosting_capacity_mw,
       min(nyhcpv_csv_fminhc) AS min_hosting_capacity_mw,
       max(nyhcpv_csv_fhcadate)::DATE AS hca_refresh_date,
       'Utility 1' AS data_source, sum(shape_length) AS shape_length,
       count(DISTINCT nyhcpv_csv_nsection) AS num_segments, ingestion_date
FROM sections
WHERE circuit_id <> ''
GROUP BY circuit_id, ingestion_date
UNION ALL
SELECT circuit_id, '2', feeder_voltage, feeder_max_hc, feeder_min_hc,
       CASE WHEN abs(offset_minutes) <= 18 * 60 THEN
           (try_strptime(stamp.clock, '%Y/%m/%d %H:%M:%S') - to_minutes(offset_minutes))::DATE
       END,
       'Utility 2', shape_length, 1, ingestion_date
FROM analysed
WHERE circuit_id <> ''
QUALIFY row_number() OVER (PARTITION BY circuit_id, ingestion_date
                           ORDER BY ingestion_timestamp DESC, record_id DESC) = 1

SELECT utility_id, circuit_id, voltage_kv, hca_refresh_date, headroom_mw,
       if(isfinite(min_hosting_capacity_mw),
          round(min_hosting_capacity_mw - installed_mw - planned_mw, 6) >= 1, NULL) AS fits_anywhere
FROM ({{hosting_headroom}}) JOIN ({{silver_circuits_scd}}) USING (utility_id, circuit_id)
WHERE headroom_mw >= 1

-- An expression: the non-null technology columns as JSON, with numbers spelled as on the JVM.
'{' || coalesce(array_to_string(list_transform(
    list_zip(
        ['solar_pv_mw', 'energy_storage_mw', 'wind_mw', 'micro_turbine_mw', 'synchronous_gen_mw',
         'induction_gen_mw', 'farm_waste_mw', 'fuel_cell_mw', 'chp_mw', 'gas_turbine_mw',
         'hydro_mw', 'ice_mw', 'steam_turbine_mw', 'other_mw'],
        {{technology_figures}}),
    lambda entry: '"' || entry[1] || '":' || CASE
        WHEN isnan(entry[2]) THEN '"NaN"'
        WHEN isinf(entry[2]) THEN if(entry[2] > 0, '"Infinity"', '"-Infinity"')
        WHEN entry[2] = 0 OR (abs(entry[2]) >= 1e-3 AND abs(entry[2]) < 1e7) THEN entry[2]::VARCHAR
        ELSE regexp_replace(
            printf('%.14e', entry[2]), '^(-?\d\.\d+?)0*e(?:\+|(-))0*(\d+)$', '\1E\2\3')
    END), ','), '') || '}'

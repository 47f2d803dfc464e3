-- An expression: the standard name of the column technology_type.
CASE WHEN upper(technology_type) IN ('SOLAR', 'PV') THEN 'Solar'
     WHEN upper(technology_type) = 'WIND' THEN 'Wind'
     WHEN upper(technology_type) IN ('BATTERY', 'BESS') THEN 'Battery'
     ELSE technology_type END

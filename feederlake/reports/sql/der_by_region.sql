SELECT ['county', 'region', NULL, 'total'][grouping(region_name, county) + 1] AS area_level,
       region_name, county, count(*) AS project_count,
       coalesce(sum(rating) FILTER (isfinite(rating) AND rating > 0), 0) AS installed_mw
FROM (
    SELECT coalesce(region_name, 'Unknown') AS region_name, coalesce(county, 'Unknown') AS county,
           nameplate_rating_mw AS rating
    FROM ({{silver_install_der}})
    LEFT JOIN service_areas ON postal_code
        = nullif(regexp_extract(trim(service_address, ' '), ' (\d{5})(-\d{4})?$', 1), '')
    WHERE utility_id = '2'
)
GROUP BY ROLLUP (region_name, county)
HAVING count(*) > 0

SELECT lower(regexp_replace(trim(location, ' '), ' +', ' ', 'g')) AS location_key,
       first(location ORDER BY uses DESC, location) AS location_name,
       count(DISTINCT location) AS spelling_count, count(*) AS installation_count,
       sum(kw) AS total_capacity_kw
FROM (
    SELECT *, count(*) OVER (PARTITION BY location) AS uses
    FROM ({{current_installations}})
    WHERE trim(location, ' ') <> '' AND kw IS NOT NULL
)
GROUP BY ALL

WITH RECURSIVE sites AS (
    SELECT project_id, trim(circuit_id, ' ') AS circuit, nameplate_rating_mw AS rating,
           lower(regexp_replace(service_address, '[^A-Za-z0-9]', '', 'g')) AS address_key
    FROM ({{silver_install_der}})
    WHERE length(address_key) >= 10 AND circuit <> '' AND isfinite(rating) AND rating > 0
), matches AS (
    SELECT a.project_id AS one, b.project_id AS other
    FROM sites AS a JOIN sites AS b USING (circuit, rating)
    WHERE levenshtein(a.address_key, b.address_key) <= 2
), reached(project_id, member) AS (
    SELECT project_id, project_id FROM sites
    UNION
    SELECT project_id, other FROM reached JOIN matches ON one = member
)
SELECT project_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY ALL
HAVING count(*) > 1

WITH RECURSIVE placements AS (
    SELECT DISTINCT trim(nyhcpv_csv_nfeeder, ' ') AS circuit_id,
           nullif(trim(nyhcpv_csv_nsection, ' '), '') AS section_id
    FROM utility1_circuits
    WHERE circuit_id <> ''
), links AS (
    SELECT DISTINCT a.circuit_id AS one, b.circuit_id AS other
    FROM placements AS a JOIN placements AS b USING (section_id)
), reached(circuit_id, member) AS (
    SELECT circuit_id, circuit_id FROM placements
    UNION
    SELECT circuit_id, other FROM reached JOIN links ON one = member
), grouped AS (
    SELECT circuit_id, min(member) AS group_id FROM reached GROUP BY ALL
)
SELECT circuit_id, group_id, group_circuits, group_sections
FROM grouped
JOIN (
    SELECT group_id, count(DISTINCT circuit_id) AS group_circuits,
           count(DISTINCT section_id) AS group_sections
    FROM grouped JOIN placements USING (circuit_id)
    GROUP BY ALL
) USING (group_id)

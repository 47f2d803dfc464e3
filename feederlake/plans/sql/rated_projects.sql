-- The gold projects with a finite rating above zero, and their status in a comparable form.
SELECT *, coalesce(upper(trim(project_status, ' ')), '') AS status
FROM ({{gold_circuit_der}})
WHERE isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0

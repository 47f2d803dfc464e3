SELECT * FROM ({{rated_projects}})
WHERE der_status = 'PLANNED' AND status NOT IN ('CANCELLED', 'WITHDRAWN', 'COMPLETED')

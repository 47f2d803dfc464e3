(WITH as_of AS (SELECT DATE '2025-09-30') FROM ({{circuit_mart_on_day}}))
UNION ALL
(WITH as_of AS (SELECT DATE '2025-12-31') FROM ({{circuit_mart_on_day}}))
UNION ALL
(WITH as_of AS (SELECT DATE '2026-03-31') FROM ({{circuit_mart_on_day}}))

SELECT * FROM dim_company
UNION ALL
SELECT *, DATE '2026-08-20', NULL, true FROM ({{added_companies}})

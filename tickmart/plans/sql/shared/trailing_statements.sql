-- Statements with their sums over four consecutive quarters.
SELECT *,
    full_date - lag(full_date, 3) OVER history BETWEEN 250 AND 300 AS is_unbroken,
    CASE WHEN is_unbroken AND count(revenue) OVER four = 4 THEN sum(revenue) OVER four END AS revenue_ttm,
    CASE WHEN is_unbroken AND count(net_income) OVER four = 4 THEN sum(net_income) OVER four END AS net_income_ttm,
    CASE WHEN is_unbroken AND count(ebitda) OVER four = 4 THEN sum(ebitda) OVER four END AS ebitda_ttm
FROM ({{statement_series}})
WINDOW history AS (PARTITION BY ticker ORDER BY date_key),
    four AS (PARTITION BY ticker ORDER BY date_key ROWS 3 PRECEDING)

WITH statements AS (
    SELECT *, year(full_date) + (month(full_date) >= 10)::INT AS fiscal_year,
        quarter(full_date) % 4 + 1 AS fiscal_quarter
    FROM ({{statement_series}})
)
SELECT MAP {0: 'quarter', 1: 'year', 3: 'sector', 7: 'total'}[grouping(sector, fiscal_year, fiscal_quarter)] AS level,
    sector, fiscal_year, fiscal_quarter, count(DISTINCT ticker) AS companies, count(*) AS statements,
    sum(revenue) AS revenue, sum(net_income) AS net_income
FROM statements
GROUP BY ROLLUP (sector, fiscal_year, fiscal_quarter)
HAVING count(*) > 0

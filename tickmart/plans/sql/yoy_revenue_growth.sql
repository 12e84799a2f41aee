WITH years AS (
    SELECT ticker, date_key // 10000 AS year, (sum(revenue) * 100)::HUGEINT AS cents
    FROM fact_financials JOIN dim_company USING (company_key)
    GROUP BY ALL
)
SELECT ticker, own.year, own.cents / 1e11 AS revenue_b,
    round(((own.cents - prior.cents) * 100000 // nullif(prior.cents, 0))::DECIMAL(30, 0) * 0.001, 2) AS yoy_growth_pct
FROM years own JOIN years prior USING (ticker)
WHERE prior.year < own.year
QUALIFY prior.year = max(prior.year) OVER (PARTITION BY ticker, own.year) AND prior.cents IS NOT NULL

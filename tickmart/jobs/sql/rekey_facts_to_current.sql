WITH facts AS (
    SELECT 'fact_daily_stock' AS fact_table, stock_fact_key AS fact_key, date_key, company_key FROM fact_daily_stock
    UNION ALL SELECT 'fact_financials', financial_key, date_key, company_key FROM fact_financials
    UNION ALL SELECT 'fact_valuation', valuation_key, date_key, company_key FROM fact_valuation
)
SELECT fact_table, fact_key, date_key, facts.company_key AS old_company_key,
    coalesce(newest.company_key, facts.company_key) AS company_key, count(*) OVER same_day AS copies
FROM facts JOIN dim_company USING (company_key) LEFT JOIN ({{current_keys}}) newest USING (ticker)
WINDOW same_day AS (PARTITION BY fact_table, ticker, date_key)
QUALIFY fact_key = min(fact_key) OVER same_day

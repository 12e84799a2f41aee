-- Each ticker's first-loaded row per day, among the rows with a positive close.
SELECT ticker, sector, fact.*, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date
FROM fact_daily_stock fact JOIN dim_company USING (company_key)
WHERE close_price > 0
QUALIFY row_number() OVER (PARTITION BY ticker, date_key ORDER BY stock_fact_key) = 1

-- Each ticker's first-loaded row per day, among the rows with a positive market cap.
SELECT ticker, sector, date_key, market_cap
FROM fact_daily_stock JOIN dim_company USING (company_key)
WHERE market_cap > 0
QUALIFY row_number() OVER (PARTITION BY ticker, date_key ORDER BY stock_fact_key) = 1

WITH facts AS (
    SELECT stock_fact_key, ticker, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date
    FROM fact_daily_stock JOIN dim_company USING (company_key)
)
SELECT facts.*, company_key AS as_of_company_key, ceo, sector, market_cap_tier
FROM facts LEFT JOIN dim_company version ON version.ticker = facts.ticker
    AND effective_date <= full_date AND coalesce(expiry_date, 'infinity'::DATE) > full_date
QUALIFY row_number() OVER (PARTITION BY stock_fact_key ORDER BY company_key) = 1

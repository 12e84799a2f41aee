SELECT strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date, company_key, ticker, company_name,
    market_cap / 1e12 AS market_cap_t,
    rank() OVER (PARTITION BY date_key ORDER BY market_cap DESC NULLS LAST) AS ranking
FROM fact_daily_stock JOIN dim_company USING (company_key)
WHERE is_current

-- The price rows of current companies, as the list of recent prices shows them.
SELECT stock_fact_key, ticker, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date,
    open_price, high_price, low_price, close_price, volume, market_cap / 1e9 AS market_cap_b, daily_return
FROM fact_daily_stock JOIN dim_company USING (company_key)
WHERE is_current

SELECT DISTINCT ticker, date_key // 100 AS month FROM ({{loaded_prices}}) JOIN dim_company USING (company_key)

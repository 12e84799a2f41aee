SELECT company_key, row_number() OVER (ORDER BY ticker, company_key) AS row_no, ticker, company_name, sector, industry,
    coalesce(market_cap, 0) / 1e9 AS market_cap_b
FROM dim_company LEFT JOIN (SELECT company_key, market_cap FROM ({{newest_prices}})) USING (company_key)
WHERE is_current

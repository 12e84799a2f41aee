SELECT payload_id, ticker, company_name, sector, industry, 'Unknown' AS ceo, 'Unknown' AS founded,
    country AS headquarters, employees, {{size_tier}} AS market_cap_tier
FROM ({{overviews}})
WHERE {{is_listed}}
